"""Classification metrics computed from the ``label`` and ``predicted`` columns.

A single aggregation counts the nine cells of each group's confusion matrix as separate columns.
Every metric is derived from that row, so identical matrices give exactly the same metrics.
"""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.ordering import TIE_DECIMALS, global_rank
from wardlight.operators.quality import require_columns
from wardlight.schema import CLASSES, EARLY_CLASS, OUTCOME_TAGS
from wardlight.session import collect_bounded

CONFUSION_CELLS = {
    (label, predicted): f"n_{label}_as_{predicted}"
    for label, predicted in product(CLASSES, CLASSES)
}
CLASS_METRICS = ("precision", "recall", "f1")

# Model ranking metrics in priority order. Recall on early readmissions matters most.
RANKING_METRICS = ("recall_lt30", "precision_macro", "f1_macro", "accuracy")
CV_METRICS = (*RANKING_METRICS, "precision_weighted", "recall_macro")

MAX_REPORT_ROWS = 100_000


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions that count each of the ``CONFUSION_CELLS``."""
    cell_index = F.col("label") * len(CLASSES) + F.col("predicted")
    return [
        F.count_if(cell_index == i).alias(name)
        for i, name in enumerate(CONFUSION_CELLS.values())
    ]


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add metric columns derived from the ``CONFUSION_CELLS`` columns. Division by zero gives 0.

    Adds ``n``, ``accuracy``, and for each class tag ``support_``, ``predicted_``, ``precision_``,
    ``recall_`` and ``f1_``. The last three also get a ``_weighted`` average by support, and a
    ``_macro`` average over the classes present in the labels or predictions.
    """

    def sum_sql(terms: Iterable[str]) -> str:
        return " + ".join(terms)

    def ratio_sql(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    totals = {"n": sum_sql(CONFUSION_CELLS.values())}
    per_class = {}
    for k, tag in enumerate(OUTCOME_TAGS):
        totals[f"support_{tag}"] = sum_sql(
            CONFUSION_CELLS[k, other] for other in CLASSES
        )
        totals[f"predicted_{tag}"] = sum_sql(
            CONFUSION_CELLS[other, k] for other in CLASSES
        )
        per_class[f"precision_{tag}"] = ratio_sql(
            CONFUSION_CELLS[k, k], f"predicted_{tag}"
        )
        per_class[f"recall_{tag}"] = ratio_sql(CONFUSION_CELLS[k, k], f"support_{tag}")
        per_class[f"f1_{tag}"] = ratio_sql(
            f"2 * {CONFUSION_CELLS[k, k]}", f"support_{tag} + predicted_{tag}"
        )

    n_present_classes = sum_sql(
        f"int(support_{tag} + predicted_{tag} > 0)" for tag in OUTCOME_TAGS
    )
    averages = {
        "accuracy": ratio_sql(sum_sql(CONFUSION_CELLS[k, k] for k in CLASSES), "n")
    }
    for metric in CLASS_METRICS:
        weighted_sum = sum_sql(
            f"{metric}_{tag} * support_{tag}" for tag in OUTCOME_TAGS
        )
        averages[f"{metric}_macro"] = ratio_sql(
            sum_sql(f"{metric}_{tag}" for tag in OUTCOME_TAGS), n_present_classes
        )
        averages[f"{metric}_weighted"] = ratio_sql(weighted_sum, "n")
    for exprs in (totals, per_class, averages):
        confusion_df = confusion_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
    return confusion_df


def compute_metrics(
    predictions_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the ``CONFUSION_CELLS``, ``with_metrics`` columns and ``extra_aggs`` per group."""
    return with_metrics(
        predictions_df.groupBy(*by).agg(*confusion_count_aggs(), *extra_aggs)
    )


def unpivot_confusion_matrix(metrics_df: DataFrame) -> DataFrame:
    """Unpivot each model's confusion matrix into nine rows of ``label``, ``predicted`` and ``n``."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(predicted).alias("predicted"),
            F.col(count_col).alias("n"),
        )
        for (label, predicted), count_col in CONFUSION_CELLS.items()
    ]
    return metrics_df.select("model", F.inline(F.array(*cells)))


def classification_report(metrics_df: DataFrame) -> DataFrame:
    """Reshape each model's ``compute_metrics`` output to a row per present class and average type."""

    def build_report_row(
        class_name: str, suffix: str, support: Column, is_present: Column
    ) -> Column:
        return F.struct(
            F.lit(class_name).alias("class_name"),
            *(
                F.col(f"{metric}_{suffix}").alias(f"{metric}_score")
                for metric in CLASS_METRICS
            ),
            support.alias("support"),
            is_present.alias("occurs"),
        )

    rows = [
        build_report_row(f"{average} avg", average, F.col("n"), F.lit(True))
        for average in ("macro", "weighted")
    ]
    for k, tag in enumerate(OUTCOME_TAGS):
        support = F.col(f"support_{tag}")
        rows.append(
            build_report_row(
                str(k), tag, support, support + F.col(f"predicted_{tag}") > 0
            )
        )
    report_df = metrics_df.select("model", F.inline(F.array(*rows)), "accuracy")
    return report_df.filter("occurs").drop("occurs")


def report_to_dict(report_df: DataFrame) -> dict:
    """Collect a ``classification_report`` into a dict nested by model, class and metric."""
    report: dict = {}
    for row in sorted(
        collect_bounded(report_df, MAX_REPORT_ROWS, "rows in a class report")
    ):
        report.setdefault(row.model, {"accuracy": row.accuracy})[row.class_name] = {
            "precision": row.precision_score,
            "recall": row.recall_score,
            "f1-score": row.f1_score,
            "support": row.support,
        }
    return report


def average_fold_metrics(fold_metrics_df: DataFrame) -> DataFrame:
    """Compute each model's unweighted mean ``CV_METRICS`` from per-fold ``compute_metrics`` output."""
    return fold_metrics_df.groupBy("model").agg(
        F.sum("n").alias("n"),
        F.count("*").cast("int").alias("n_folds"),
        *(F.avg(name).alias(f"cv_{name}") for name in CV_METRICS),
        F.stddev_pop("f1_macro").alias("cv_f1_macro_std"),
    )


def metric_gains(untuned_df: DataFrame, tuned_df: DataFrame) -> DataFrame:
    """Compute the ``gain`` per ``metric`` for the models in both ``average_fold_metrics`` results."""

    def unpivot_metrics(cv_metrics_df: DataFrame, value_col: str) -> DataFrame:
        return cv_metrics_df.unpivot(
            "model", [f"cv_{metric}" for metric in CV_METRICS], "metric", value_col
        )

    joined_df = unpivot_metrics(untuned_df, "untuned").join(
        unpivot_metrics(tuned_df, "tuned"), ["model", "metric"]
    )
    return joined_df.withColumn("gain", F.col("tuned") - F.col("untuned"))


def descending_metric_order(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the rounded metric columns, descending with nulls last."""
    return [F.round(name, TIE_DECIMALS).desc_nulls_last() for name in columns]


def rank_models(
    results_df: DataFrame,
    prefix: str,
    metrics: Sequence[str] = RANKING_METRICS,
    key: str = "model",
) -> DataFrame:
    """Add a 1-based ``<prefix>_rank``, ordered by the prefixed ``metrics`` and then by ``key``."""
    columns = [f"{prefix}_{name}" for name in metrics]
    require_columns(results_df, [key, *columns], "The table to rank")
    return results_df.withColumn(
        f"{prefix}_rank", global_rank(*descending_metric_order(columns), key)
    )


def alert_lift(metrics_df: DataFrame) -> DataFrame:
    """Compute each model's lift in detecting early readmissions over equally many random alerts."""
    cases = F.col("support_lt30")
    alerts = F.col("predicted_lt30")
    true_positives = F.col(CONFUSION_CELLS[EARLY_CLASS, EARLY_CLASS])
    baseline_true_positives = alerts.cast("double") * cases / F.col("n")
    return metrics_df.select(
        "model",
        "n",
        cases.alias("cases"),
        alerts.alias("alerts"),
        true_positives.alias("hits"),
        baseline_true_positives.alias("random_hits"),
        F.try_divide(true_positives, baseline_true_positives).alias("lift"),
        (true_positives - baseline_true_positives).alias("extra_hits"),
    )
