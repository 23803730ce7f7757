"""Derive decision rules, care team worklists and representative cases from predictions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, to_indicator
from wardlight.functions.dates import utc_date
from wardlight.functions.lookups import nested_literal, name_at
from wardlight.operators.classification import (
    CONFUSION_CELLS,
    RANKING_METRICS,
    descending_metric_order,
    with_metrics,
)
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import top_k_per_group, with_position
from wardlight.operators.prediction_log import (
    is_correct,
    get_labelled_predictions,
    deduplicate_predictions,
)
from wardlight.schema import EARLY_CLASS, ENCOUNTER_ID
from wardlight.session import checkpoint

THRESHOLD_PCTS = tuple(range(20, 71, 5))
MARGIN_PCTS = (0, -2, -5, -10)
CAPACITY_PCTS = (1, 5, 10, 20)
RANK_ACCURACY = 10_000

NUM_REPRESENTATIVE_CASES = 3
CASE_COLUMNS = ("pick_no", "reason", ENCOUNTER_ID, "label", "predicted", "confidence")


def rank_decision_rules(
    log_df: DataFrame,
    threshold_pcts: Sequence[int] = THRESHOLD_PCTS,
    margin_pcts: Sequence[int] = MARGIN_PCTS,
) -> DataFrame:
    """Rank the argmax rule and a grid of rules that favour early readmission, per model.

    Each grid rule predicts the early class if ``p2`` is at least its threshold or at least
    ``max(p0, p1)`` plus its margin. The numbers of thresholds and margins that a row meets
    determine the result of every rule, so rows are pre-aggregated by those two counts before the
    rules are applied.
    """
    thresholds = sorted(threshold_pcts)
    margins = sorted(margin_pcts)
    p2 = F.col("p2")
    max_other_prob = F.greatest("p0", "p1")
    bucketed_df = get_labelled_predictions(
        log_df,
        "predicted",
        sum_columns(to_indicator(p2 >= pct / 100) for pct in thresholds).alias(
            "thresholds"
        ),
        sum_columns(
            to_indicator(p2 >= max_other_prob + pct / 100) for pct in margins
        ).alias("margins"),
    )
    rules = [{"strategy": "argmax_default"}] + [
        {
            "strategy": "promote_lt30",
            "t2_pct": threshold,
            "margin_pct": margin,
            "t_no": i,
            "m_no": j,
        }
        for (i, threshold), (j, margin) in product(
            enumerate(thresholds), enumerate(margins)
        )
    ]
    rules_schema = (
        "array<struct<strategy:string,t2_pct:int,margin_pct:int,t_no:int,m_no:int>>"
    )
    is_promoted = (F.col("thresholds") > F.col("t_no")) | (
        F.col("margins") > F.col("m_no")
    )
    rule_prediction = F.when(is_promoted, EARLY_CLASS).otherwise(F.col("predicted"))

    def count_cell(label: int, predicted: int) -> Column:
        return F.sum(
            F.col("count")
            * to_indicator((F.col("label") == label) & (rule_prediction == predicted))
        )

    rule_keys = ["model", "strategy", "t2_pct", "margin_pct"]
    confusion_df = (
        bucketed_df.groupBy("model", "label", "predicted", "thresholds", "margins")
        .count()
        .select("*", F.inline(nested_literal(rules, rules_schema)))
        .groupBy(*rule_keys)
        .agg(*(count_cell(*cell).alias(name) for cell, name in CONFUSION_CELLS.items()))
    )
    rank = F.rank().over(
        Window.partitionBy("model").orderBy(*descending_metric_order(RANKING_METRICS))
    )
    return with_metrics(confusion_df).select(
        *rule_keys, *RANKING_METRICS, rank.alias("rule_rank")
    )


def daily_worklist(log_df: DataFrame, capacity_pct: int = 10) -> DataFrame:
    """Return the highest-risk ``capacity_pct`` percent of encounters per model and UTC day.

    The number of encounters is rounded up. ``priority`` starts at 1 for the highest ``p2``, with
    ties broken by lowest encounter ID.
    """
    scored_df = deduplicate_predictions(
        log_df.dropna(subset=["p2"]), utc_date("scored_at").alias("score_date"), "p2"
    )
    partition_keys = ["model", "score_date"]
    ranked_df = with_position(
        scored_df, partition_keys, [F.desc("p2"), ENCOUNTER_ID], "priority"
    )
    within_capacity = (F.col("priority") - 1) * 100 < F.col(
        "priority_total"
    ) * capacity_pct
    return ranked_df.filter(within_capacity).select(
        *partition_keys, ENCOUNTER_ID, "priority", "p2"
    )


def capacity_cutoffs(
    log_df: DataFrame, capacity_pcts: Sequence[int] = CAPACITY_PCTS
) -> DataFrame:
    """Compute an approximate ``p2`` cutoff and its exact alert counts per model and capacity."""
    scored_df = log_df.dropna(subset=["p2"])
    quantiles = [1 - pct / 100 for pct in capacity_pcts]
    approx_cutoffs = F.percentile_approx("p2", quantiles, RANK_ACCURACY).alias("cuts")
    by_model = deduplicate_predictions(scored_df, "p2").groupBy("model")
    cutoffs_df = checkpoint(by_model.agg(F.count("*").alias("n"), approx_cutoffs))
    p2 = F.col("p2")
    alerts_df = lookup_join(
        scored_df, cutoffs_df, ["model"], spread_by=ENCOUNTER_ID
    ).filter(p2 >= F.array_min("cuts"))
    return (
        deduplicate_predictions(alerts_df, "p2", "n", "cuts")
        .select("*", F.posexplode("cuts").alias("cut_no", "threshold"))
        .groupBy(
            "model",
            nested_literal(capacity_pcts, "array<int>")[F.col("cut_no")].alias(
                "capacity_pct"
            ),
            "n",
            "threshold",
        )
        .agg(
            F.count_if(p2 > F.col("threshold")).alias("rows_above"),
            F.count_if(p2 >= F.col("threshold")).alias("rows_at_or_above"),
        )
    )


def select_representative_cases(
    predictions_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Select up to three distinct rows per group, adding ``pick_no`` and ``reason``.

    The rows are the most confident correct prediction, the least confident prediction and the most
    confident misclassification. If one does not exist or is already selected, the most confident
    remaining row is used instead. Ties are broken by lowest encounter ID.
    """
    confidence = F.col("confidence")
    sort_keys = {
        "confident_correct": F.when(is_correct(), -confidence),
        "least_confident": confidence,
        "confident_error": F.when(~is_correct(), -confidence),
        "filler": -confidence,
    }
    exploded_df = predictions_df.select(
        "*", F.posexplode(F.array(*sort_keys.values())).alias("reason_no", "sort_key")
    ).filter(F.isnotnull("sort_key"))
    candidate_order = ["sort_key", ENCOUNTER_ID]
    selection_order = ["reason_no", *candidate_order]
    candidates_df = (
        top_k_per_group(
            exploded_df, [*by, "reason_no"], candidate_order, NUM_REPRESENTATIVE_CASES
        )
        .withColumn("reason", name_at(sort_keys, F.col("reason_no")))
        .withColumn(
            "nth",
            F.row_number().over(
                Window.partitionBy(*by, "reason_no").orderBy(*candidate_order)
            ),
        )
        .filter((F.col("nth") == 1) | (F.col("reason") == "filler"))
    )
    pick_no = F.row_number().over(Window.partitionBy(*by).orderBy(*selection_order))
    return (
        top_k_per_group(candidates_df, [*by, ENCOUNTER_ID], selection_order, 1)
        .select(pick_no.alias("pick_no"), "reason", *predictions_df.columns)
        .filter(F.col("pick_no") <= NUM_REPRESENTATIVE_CASES)
    )
