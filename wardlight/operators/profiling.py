"""Completeness and cardinality profiling for the columns of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from wardlight.functions.arithmetic import percent
from wardlight.operators.counting import (
    reindex_by_column_name,
    value_counts,
    with_column_totals,
)
from wardlight.operators.quantiles import QUARTILES, box_statistics
from wardlight.schema import MISSING_MARKER, text_columns
from wardlight.session import union_all

# Sketch sizes: a standard error of 0.6% on distinct counts, and a rank error of 0.3% on quartiles.
HLL_LOG_BUCKETS = 15
KLL_SIZE = 1000


def group_columns_by_type(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, Column]]:
    """Group columns by type name so they can be counted together, casting integers to ``long``."""
    columns_by_type: dict[str, dict[str, Column]] = {}
    for name in columns:
        data_type = frame.schema[name].dataType
        type_name = (
            "long" if isinstance(data_type, IntegralType) else data_type.simpleString()
        )
        columns_by_type.setdefault(type_name, {})[name] = F.col(name).cast(type_name)
    return columns_by_type


def profile_columns(
    frame: DataFrame, text_counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute exact non-null, missing and distinct counts for each column.

    A value is missing if it is null or ``MISSING_MARKER``. ``n_unique`` counts null as a value;
    ``n_categories`` does not, and is set for string columns only. Pass their precomputed
    ``value_counts`` as ``text_counts_df`` to avoid scanning the string columns again.
    """
    is_not_null = F.isnotnull("value")
    profile_dfs = []
    for type_name, columns in group_columns_by_type(frame, frame.columns).items():
        is_missing = (
            ~is_not_null | (F.col("value") == MISSING_MARKER)
            if type_name == "string"
            else ~is_not_null
        )
        is_precomputed = type_name == "string" and text_counts_df is not None
        counts_df = text_counts_df if is_precomputed else value_counts(frame, columns)
        profile_dfs.append(
            counts_df.groupBy("column_name").agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(is_not_null, F.col("n"))).alias("non_null_count"),
                F.sum(F.when(is_missing, F.col("n"))).alias("missing_count"),
                F.count("*").alias("n_unique"),
                F.count("value").alias("n_values"),
            )
        )
    is_text = F.col("column_name").isin(text_columns(frame))
    return (
        reindex_by_column_name(union_all(profile_dfs), frame.columns)
        .fillna(0)
        .select(
            "column_name",
            is_text.alias("is_text"),
            "non_null_count",
            "missing_count",
            percent(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
            "n_unique",
            F.when(is_text, F.col("n_values")).alias("n_categories"),
        )
    )


def missing_value_summary(profile_df: DataFrame) -> DataFrame:
    """Return the profiled columns that have missing values, by descending missing count."""
    return (
        profile_df.filter(F.col("missing_count") > 0)
        .select("column_name", "missing_count", "missing_pct")
        .orderBy(F.desc("missing_count"), "column_name")
    )


def approx_profile_columns(frame: DataFrame) -> DataFrame:
    """Compute approximate distinct counts, plus approximate quartiles for integer columns.

    This is cheap because each task shuffles only fixed-size sketches, regardless of cardinality.
    """
    # The HLL sketch would decode every string and skip empty ones, so feed it hashes instead. They
    # are precomputed because Spark evaluates expressions in a sketch aggregate without codegen.
    hashed_df = frame.withColumns(
        {
            f"_{name}_hash": F.when(F.isnotnull(name), F.xxhash64(name))
            for name in frame.columns
        }
    )

    def build_sketches(field: StructField) -> Column:
        hashes = F.col(f"_{field.name}_hash")
        kll_sketch = F.lit(None).cast("binary")
        if isinstance(field.dataType, IntegralType):
            kll_sketch = F.kll_sketch_agg_bigint(field.name, KLL_SIZE)
        hll_sketch = F.hll_sketch_agg(hashes, HLL_LOG_BUCKETS)
        return F.struct(F.lit(field.name), F.count(hashes), hll_sketch, kll_sketch)

    estimates = F.kll_sketch_get_quantile_bigint(
        "ranks", F.lit(list(QUARTILES.values()))
    )
    quartiles = F.when(F.col("non_null_count") > 0, estimates)
    return (
        hashed_df.agg(F.array(*map(build_sketches, frame.schema)).alias("sketches"))
        .select(
            F.inline("sketches").alias(
                "column_name", "non_null_count", "hashes", "ranks"
            )
        )
        .select(
            "column_name",
            "non_null_count",
            F.hll_sketch_estimate("hashes").alias("distinct_estimate"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def rare_values(frame: DataFrame, threshold_pct: float = 1) -> DataFrame:
    """Return each value found in under ``threshold_pct`` of a string column's non-null rows."""
    counts_df = value_counts(frame, text_columns(frame)).filter(F.isnotnull("value"))
    total_aggs = [F.sum("n").alias("filled"), F.count("*").alias("n_categories")]
    n, non_null_count = F.col("n"), F.col("filled")
    return (
        with_column_totals(counts_df, total_aggs)
        .filter(n * 100 < non_null_count * threshold_pct)
        .select(
            "column_name",
            "n_categories",
            "value",
            n,
            percent(n, non_null_count).alias("pct"),
        )
    )


def rare_value_summary(rare_df: DataFrame, list_values: bool = False) -> DataFrame:
    """Aggregate the output of ``rare_values`` to one row per column.

    ``list_values`` adds an array of each column's rare values, most frequent first. The array is
    collected in a single task, so avoid it for high-cardinality columns such as free text.
    """
    by_frequency = F.sort_array(F.collect_list(F.struct(-F.col("n"), "value")))
    list_aggs = [by_frequency.value.alias("rare_values")] if list_values else []
    return rare_df.groupBy("column_name", "n_categories").agg(
        F.count("*").alias("n_rare"), *list_aggs, F.sum("pct").alias("rare_pct")
    )


def outlier_summary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each numeric column's 1.5 * IQR outliers as a count and a percentage of all rows."""
    box_stats_df = box_statistics(value_counts(frame, columns), ["column_name"])
    outlier_count = F.zeroifnull("n_outliers")
    return reindex_by_column_name(box_stats_df, columns).select(
        "column_name",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        outlier_count.alias("outlier_count"),
        percent(outlier_count, F.lit(frame.count())).alias("outlier_pct"),
    )
