"""Reproducible splits, folds, samples and class balancing of the training encounters."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import balancing, splitting
from wardlight.operators.cohort import (
    LABEL_COLUMNS,
    get_labelled_encounters,
    with_binary_label,
)
from wardlight.schema import COUNT_COLUMNS, ENCOUNTER_ID, OUTCOME
from wardlight.sources.tables import read_train


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly split encounters into train and test, stratified by outcome with exact counts."""
    outcomes_df = read_train(spark, data_dir).select(ENCOUNTER_ID, OUTCOME)
    return splitting.with_split(outcomes_df, OUTCOME, test_share, seed)


def unstratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly split encounters into train and test sets of exact size, without stratification."""
    outcomes_df = read_train(spark, data_dir).select(ENCOUNTER_ID, OUTCOME)
    return splitting.with_split(outcomes_df, None, test_share, seed)


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign labelled encounters to shuffled cross-validation folds, stratified by class."""
    labels_df = get_labelled_encounters(read_train(spark, data_dir)).select(
        ENCOUNTER_ID, "label"
    )
    return splitting.with_folds(labels_df, folds, seed)


def sample_background_data(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of training encounters as background data for model explanations."""
    features_df = read_train(spark, data_dir).select(ENCOUNTER_ID, *COUNT_COLUMNS)
    return splitting.uniform_sample(features_df, size, seed)


def compute_balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the outcome and compute a balanced class weight for each labelled encounter."""
    cohort = with_binary_label(get_labelled_encounters(read_train(spark, data_dir)))
    weight = balancing.balanced_class_weight(balancing.count_rows_by_class(cohort))
    return cohort.select(ENCOUNTER_ID, *LABEL_COLUMNS, weight.alias("class_weight"))


def oversample_minority_classes(
    spark: SparkSession, data_dir: str, neighbours: int = 5, seed: int = 42
) -> DataFrame:
    """Generate synthetic minority-class rows by applying SMOTE to the count columns."""
    cohort = get_labelled_encounters(read_train(spark, data_dir)).dropna(
        subset=COUNT_COLUMNS
    )
    synthetic_df = balancing.generate_smote_samples(
        cohort, COUNT_COLUMNS, neighbours, seed
    )
    return synthetic_df.withColumnRenamed("point", "synthetic_counts")
