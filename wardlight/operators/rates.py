"""Outcome rates of a labelled cohort, grouped by categorical attributes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import percent
from wardlight.functions.outcome import CLASS_COUNT_COLUMNS, class_counts, is_readmitted
from wardlight.operators.counting import Columns, value_counts
from wardlight.operators.ordering import with_position
from wardlight.schema import OUTCOME, OUTCOME_TAGS, OUTCOMES

RATE_COLUMNS = tuple(f"pct_{tag}" for tag in OUTCOME_TAGS)


def outcome_counts(cohort: DataFrame, attributes: Columns) -> DataFrame:
    """Compute ``value_counts`` with per-outcome row counts for all attributes in one scan."""
    return value_counts(cohort, attributes, class_counts())


def outcome_rates(cohort: DataFrame, attributes: Columns) -> DataFrame:
    """Compute row counts and outcome percentages per ``attribute`` and non-null ``category``."""
    return outcome_rates_from_counts(
        outcome_counts(cohort, attributes), list(attributes)
    )


def outcome_rates_from_counts(
    counts_df: DataFrame,
    attributes: Sequence[str],
    regroup: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute ``outcome_rates`` for the given attributes from precomputed ``outcome_counts``.

    ``regroup`` maps values to broader categories. It runs once per distinct value, not per row.
    """
    counts_df = counts_df.filter(F.col("column_name").isin(*attributes))
    if regroup:
        sum_aggs = [F.sum(name).alias(name) for name in ("n", *CLASS_COUNT_COLUMNS)]
        counts_df = counts_df.groupBy(
            "column_name", regroup(F.col("value")).alias("value")
        ).agg(*sum_aggs)
    return counts_df.filter(F.isnotnull("value")).select(
        F.col("column_name").alias("attribute"),
        F.col("value").alias("category"),
        "n",
        *(
            percent(F.col(n), F.col("n")).alias(pct)
            for n, pct in zip(CLASS_COUNT_COLUMNS, RATE_COLUMNS)
        ),
    )


def outcome_breakdown(counts_df: DataFrame, category: Column) -> DataFrame:
    """Unpivot ``outcome_counts`` to one row per observed ``category`` and outcome.

    Each row includes the category ``total`` and the outcome's ``percentage`` of it.
    """
    outcome_structs = [
        F.struct(F.lit(outcome).alias(OUTCOME), F.col(count_column).alias("n"))
        for outcome, count_column in zip(OUTCOMES, CLASS_COUNT_COLUMNS)
    ]
    return (
        counts_df.groupBy(category.alias("category"))
        .agg(
            F.sum("n").alias("total"),
            *(F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS),
        )
        .select("category", F.inline(F.array(*outcome_structs)), "total")
        .filter(F.col("n") > 0)
        .withColumn("percentage", percent(F.col("n"), F.col("total")))
    )


def readmission_risk(
    cohort: DataFrame, by: Sequence[Column | str], min_rows: int = 1
) -> DataFrame:
    """Compute ``n`` and the readmission ``risk_rate`` for groups of at least ``min_rows`` rows."""
    return (
        cohort.groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg(is_readmitted().cast("int")).alias("risk_rate"),
        )
        .filter(F.col("n") >= min_rows)
    )


def with_risk_rank(risk_df: DataFrame, key: str) -> DataFrame:
    """Add ``risk_rank`` (1 is the highest risk, ties broken by ``key``) and ``risk_rank_total``."""
    ranked_df = with_position(risk_df, [], [F.desc("risk_rate"), key], "risk_rank")
    return ranked_df.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def risk_extremes(risk_df: DataFrame, key: str, n_per_side: int = 15) -> DataFrame:
    """Return the highest- and lowest-risk groups, labelled by ``side``.

    If there are fewer than ``2 * n_per_side`` groups, some appear on both sides.
    """
    rank = F.col("risk_rank")
    sides = F.array(
        F.when(rank <= n_per_side, "highest"),
        F.when(rank > F.col("risk_rank_total") - n_per_side, "lowest"),
    )
    return (
        with_risk_rank(risk_df, key)
        .select(F.explode(sides).alias("side"), key, "risk_rank", "n", "risk_rate")
        .filter(F.isnotnull("side"))
    )
