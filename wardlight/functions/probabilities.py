"""Expressions derived from the class probability columns ``p0``, ``p1`` and ``p2``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, all_not_null
from wardlight.functions.lookups import first_match
from wardlight.schema import PROBABILITY_COLUMNS

AUTO_CONFIDENCE_THRESHOLD = 0.8
LOW_CONFIDENCE_THRESHOLD = 0.6


def is_scored() -> Column:
    """Return whether all class probabilities are non-null."""
    return all_not_null(PROBABILITY_COLUMNS)


def arg_max(columns: Sequence[str]) -> Column:
    """Return the index of the column with the largest value. Ties go to the lowest index."""
    max_value = F.greatest(*columns)
    return first_match(
        ((F.col(name) == max_value, k) for k, name in enumerate(columns)), None
    )


def predicted_class() -> Column:
    """Return the most probable class, or null if scoring failed. Ties go to the lowest class."""
    return F.when(is_scored(), arg_max(PROBABILITY_COLUMNS))


def confidence() -> Column:
    """Return the probability of the predicted class, or null if scoring failed."""
    return F.when(is_scored(), F.greatest(*PROBABILITY_COLUMNS))


def readmission_score() -> Column:
    """Return the probability of an early or late readmission, or null if scoring failed."""
    return F.when(is_scored(), 1.0 - F.col("p0"))


def route_by_confidence(threshold: float = AUTO_CONFIDENCE_THRESHOLD) -> Column:
    """Return ``auto`` if the confidence meets the threshold, else ``review`` for clinician review."""
    return F.when(confidence() >= threshold, "auto").otherwise("review")


def softmax(score_columns: Sequence[str]) -> list[Column]:
    """Compute the softmax of the scores, subtracting the maximum to avoid overflow."""
    max_score = F.greatest(*score_columns)
    exp_scores = [F.exp(F.col(name) - max_score) for name in score_columns]
    return [exp_score / sum_columns(exp_scores) for exp_score in exp_scores]
