"""Triage, fairness monitoring and error analysis jobs over the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import probabilities
from wardlight.models.linear import LinearModel
from wardlight.operators import classification, reliability, subgroups, triage
from wardlight.operators.prediction_log import (
    get_labelled_predictions,
    deduplicate_predictions,
)
from wardlight.sources.tables import read_table, read_test, read_train

FAIRNESS_ATTRIBUTES = ("race", "age", "payer_code")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def route_predictions(
    spark: SparkSession,
    data_dir: str,
    threshold: float = probabilities.AUTO_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Assign each logged prediction a class, a confidence and a route (automatic or clinician review)."""
    return deduplicate_predictions(
        _read_prediction_log(spark, data_dir),
        probabilities.predicted_class().alias("predicted"),
        probabilities.confidence().alias("confidence"),
        probabilities.readmission_score().alias("readmission_score"),
        probabilities.route_by_confidence(threshold).alias("route"),
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the automation rate and the accuracy of each route for each confidence threshold."""
    return reliability.confidence_sweep(
        get_labelled_predictions(
            _read_prediction_log(spark, data_dir), "predicted", "confidence"
        )
    )


def decision_rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decision rules that trade precision for higher recall on early readmissions."""
    return triage.rank_decision_rules(_read_prediction_log(spark, data_dir))


def triage_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each model's early-readmission alerts over the same number of random alerts."""
    predictions_df = get_labelled_predictions(
        _read_prediction_log(spark, data_dir), "predicted"
    )
    return classification.alert_lift(
        classification.compute_metrics(predictions_df, ["model"])
    )


def capacity_worklist(
    spark: SparkSession, data_dir: str, capacity_pct: int = 10
) -> DataFrame:
    """Build the daily follow-up worklist from the top ``capacity_pct`` percent of discharges by risk."""
    return triage.daily_worklist(_read_prediction_log(spark, data_dir), capacity_pct)


def approx_capacity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk threshold at which each model's alerts fill a given follow-up capacity."""
    return triage.capacity_cutoffs(_read_prediction_log(spark, data_dir))


def representative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's most confident correct, least confident and most confident incorrect prediction."""
    predictions_df = get_labelled_predictions(
        _read_prediction_log(spark, data_dir), "predicted", "confidence"
    )
    return triage.select_representative_cases(predictions_df, ["model"]).select(
        "model", *triage.CASE_COLUMNS
    )


def subgroup_performance(
    spark: SparkSession,
    data_dir: str,
    attributes: tuple[str, ...] = FAIRNESS_ATTRIBUTES,
) -> DataFrame:
    """Monitor fairness by comparing each model's alerts and errors across race, age and payer."""
    predictions_df = get_labelled_predictions(
        _read_prediction_log(spark, data_dir), "predicted"
    )
    return subgroups.subgroup_metrics(
        predictions_df, read_test(spark, data_dir), attributes
    ).select(
        "model",
        "attribute",
        "category",
        "n",
        "accuracy",
        (F.col("predicted_lt30") / F.col("n")).alias("alert_rate"),
        "recall_lt30",
        "precision_lt30",
        "f1_macro",
    )


def patient_overlap_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data leakage by comparing metrics on encounters and patients seen in training with new ones."""
    predictions_df = get_labelled_predictions(
        _read_prediction_log(spark, data_dir), "predicted"
    )
    test_df = read_test(spark, data_dir)
    train_df = read_train(spark, data_dir)
    return subgroups.overlap_metrics(predictions_df, test_df, train_df).select(
        "model", "overlap_kind", "n", "n_patients", "accuracy", "recall_lt30"
    )


def error_feature_gaps(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Compare the means of the saved model's top features between correct and incorrect predictions."""
    model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
    features = {term.name: term.value() for term in model.strongest_terms(top)}
    predictions_df = get_labelled_predictions(
        _read_prediction_log(spark, data_dir), "predicted"
    )
    return subgroups.error_gaps(predictions_df, read_test(spark, data_dir), features)
