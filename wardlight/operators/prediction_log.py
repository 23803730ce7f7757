"""Views of a prediction log, which may contain duplicate, unlabelled or unscored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.probabilities import (
    confidence,
    is_scored,
    predicted_class,
    readmission_score,
)
from wardlight.schema import ENCOUNTER_ID


def deduplicate_predictions(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns, deduplicated by encounter and model.

    Rows with the same encounter and model are assumed to be exact duplicates. Projecting before
    deduplicating keeps unused columns out of the shuffle.
    """
    projected_df = log_df.select(ENCOUNTER_ID, "model", *columns)
    return (
        projected_df.dropDuplicates([ENCOUNTER_ID, "model"])
        if log_df.isStreaming
        else projected_df.distinct()
    )


def get_labelled_predictions(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``label`` and the given columns for each distinct labelled, fully scored prediction.

    ``columns`` may also refer to the derived ``predicted``, ``confidence`` and
    ``readmission_score`` columns.
    """
    labelled_df = log_df.filter(F.isnotnull("label") & is_scored()).withColumns(
        {
            "predicted": predicted_class(),
            "confidence": confidence(),
            "readmission_score": readmission_score(),
        }
    )
    return deduplicate_predictions(labelled_df, "label", *columns)


def is_correct() -> Column:
    """Return whether the predicted class matches the label."""
    return F.col("predicted") == F.col("label")
