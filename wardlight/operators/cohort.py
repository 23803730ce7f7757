"""Label encounters, and combine or separate the train and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.outcome import has_valid_outcome, is_readmitted, outcome_class
from wardlight.schema import OUTCOME, REQUIRED_COLUMNS

TRAIN, TEST = "train", "test"
LABEL_COLUMNS = ("label", "label_binary")


def get_labelled_encounters(encounters: DataFrame) -> DataFrame:
    """Return the encounters with a valid outcome, adding the outcome class as ``label``."""
    return encounters.filter(has_valid_outcome()).withColumn("label", outcome_class())


def with_binary_label(cohort: DataFrame) -> DataFrame:
    """Add ``label_binary``: 1 for either kind of readmission, else 0."""
    return cohort.withColumn("label_binary", is_readmitted().cast("int"))


def get_unlabelled_encounters(encounters: DataFrame) -> DataFrame:
    """Return the encounters that ``get_labelled_encounters`` excludes, with the ``reason``."""
    reason = F.when(F.isnull(OUTCOME), "missing_outcome").otherwise("invalid_outcome")
    return encounters.filter(~has_valid_outcome()).withColumn("reason", reason)


def drop_non_feature_columns(df: DataFrame) -> DataFrame:
    """Drop the id, outcome, label and split metadata columns, leaving only model features."""
    return df.drop("dataset", "fold", *REQUIRED_COLUMNS, *LABEL_COLUMNS)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, with a leading ``dataset`` column that identifies the source."""
    return train_df.select(F.lit(TRAIN).alias("dataset"), "*").unionByName(
        test_df.select(F.lit(TEST).alias("dataset"), "*")
    )


def is_in_dataset(dataset: str) -> Column:
    """Return a predicate that matches the rows of ``dataset`` in a ``union_train_test`` result."""
    return F.col("dataset") == dataset


def split_by_dataset(combined_df: DataFrame) -> dict[str, DataFrame]:
    """Split a ``union_train_test`` result into its train and test sets, keyed by name."""
    return {
        name: combined_df.filter(is_in_dataset(name)).drop("dataset")
        for name in (TRAIN, TEST)
    }


def dataset_count_aggs() -> list[Column]:
    """Return the ``train_rows`` and ``test_rows`` aggregates for a ``union_train_test`` result."""
    return [
        F.count_if(is_in_dataset(name)).alias(f"{name}_rows") for name in (TRAIN, TEST)
    ]
