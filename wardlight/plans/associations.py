"""Jobs for feature-outcome association, pairwise feature association and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.outcome import outcome_class
from wardlight.functions.statistics import pearson
from wardlight.operators import association, selection
from wardlight.operators.cohort import TEST, TRAIN, get_labelled_encounters
from wardlight.operators.counting import to_column_map, aggregate_per_column
from wardlight.operators.ordering import TIE_DECIMALS, global_rank
from wardlight.schema import COUNT_COLUMNS, DIAGNOSIS_COLUMNS, OUTCOME
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_test, read_train

PROTECTED_FEATURES = ("gender", "a1cresult")
KEY_CATEGORIES = (
    "race",
    "gender",
    "age",
    "payer_code",
    "medical_specialty",
    "admission_source_id",
    *DIAGNOSIS_COLUMNS,
    "a1cresult",
    "insulin",
    "med_change",
    "diabetesmed",
    OUTCOME,
)


def count_column_correlations(encounters_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of the count columns and the outcome class index."""
    variables = to_column_map(COUNT_COLUMNS) | {"readmitted_target": outcome_class()}
    return association.pearson_matrix(encounters_df, variables)


def _test_text_features(encounters_df: DataFrame) -> DataFrame:
    features = association.get_text_feature_columns(encounters_df)
    return association.run_chi_square_tests(
        get_labelled_encounters(encounters_df), features
    )


def chi_square_tests(
    spark: SparkSession,
    data_dir: str,
    alpha: float = selection.ALPHA,
    min_effect: float = selection.MIN_EFFECT_SIZE,
) -> DataFrame:
    """Test each text feature against the outcome, reporting effect size and selection flags."""
    return _test_text_features(read_train(spark, data_dir)).select(
        "feature",
        "n",
        "dof",
        "chi2",
        F.round("p_value", selection.P_VALUE_DECIMALS).alias("p_value"),
        "cramers_v",
        (F.col("p_value") < alpha).alias("is_significant"),
        selection.meets_selection_thresholds(alpha, min_effect).alias("is_kept"),
    )


def chi_square_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_features: int = 10,
    protected: tuple[str, ...] = PROTECTED_FEATURES,
) -> DataFrame:
    """Select the text features most associated with the outcome, always keeping ``protected``.

    Writes the ``selection`` table, plus ``train`` and ``test`` with the unselected text features
    dropped.
    """
    folder = Folder.for_job(spark, "selection", output)
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    selection_df = selection.select_features(
        _test_text_features(train_df), max_features=max_features, protected=protected
    )
    selection_df = folder.write("selection", selection_df)
    dropped_features = selection.get_dropped_features(selection_df)
    folder.write_all(
        {TRAIN: train_df.drop(*dropped_features), TEST: test_df.drop(*dropped_features)}
    )
    return selection_df.select("feature", "cramers_v", "decision", "is_kept")


def selection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text features that pass each pair of significance level and minimum effect size."""
    return selection.threshold_sweep(_test_text_features(read_train(spark, data_dir)))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected Cramer's V for every pair of key categorical columns."""
    return association.cramers_v_matrix(read_train(spark, data_dir), KEY_CATEGORIES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the count columns with each other and with the outcome class index."""
    return count_column_correlations(read_train(spark, data_dir))


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the count columns by absolute correlation with the outcome class index."""
    cohort_df = get_labelled_encounters(read_train(spark, data_dir))
    abs_correlation = F.round(F.abs("correlation"), TIE_DECIMALS)
    return aggregate_per_column(
        cohort_df, COUNT_COLUMNS, pearson("value", "label")
    ).withColumn(
        "strength_rank", global_rank(abs_correlation.desc_nulls_last(), "column_name")
    )


def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every numeric column and every category by its correlation with the three classes."""
    return association.class_correlations(
        get_labelled_encounters(read_train(spark, data_dir))
    )
