"""Label encoding for the readmission outcome."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.lookups import first_match
from wardlight.schema import CLASSES, OUTCOME, OUTCOME_TAGS, OUTCOMES

CLASS_COUNT_COLUMNS = tuple(f"n_{tag}" for tag in OUTCOME_TAGS)


def has_valid_outcome() -> Column:
    """Return whether the outcome exactly matches one of ``OUTCOMES``. Never null."""
    return F.isnotnull(OUTCOME) & F.col(OUTCOME).isin(*OUTCOMES)


def outcome_class() -> Column:
    """Encode the outcome as 0 (no readmission), 1 (late) or 2 (early), and other values as null."""
    return first_match(
        ((F.col(OUTCOME) == outcome, k) for k, outcome in enumerate(OUTCOMES)), None
    )


def is_readmitted() -> Column:
    """Return whether ``label`` indicates an early or late readmission."""
    return F.col("label") > 0


def class_counts() -> list[Column]:
    """Return aggregates that count the rows per ``label``, aliased as ``CLASS_COUNT_COLUMNS``."""
    return [
        F.count_if(F.col("label") == k).alias(CLASS_COUNT_COLUMNS[k]) for k in CLASSES
    ]
