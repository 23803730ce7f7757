"""Exact quartiles and box-plot statistics.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These functions
use value counts and a distributed running total instead, so they also scale to high-cardinality
columns such as ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_running_totals
from wardlight.session import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
FENCE_IQR_MULTIPLIER = 1.5
NOTCH_IQR_MULTIPLIER = 1.57


def _quantile(probability: float) -> Column:
    """Return an aggregate that interpolates at zero-based position ``probability * (n - 1)``."""
    position = probability * (F.col("upto_total") - 1)
    lower = F.min(F.when(F.col("upto") > F.floor(position), F.col("value"))).cast(
        "double"
    )
    upper = F.min(F.when(F.col("upto") > F.ceil(position), F.col("value"))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quartiles(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``q2`` and ``q3`` per group from counts ``n`` of each non-null ``value``."""
    return (
        with_running_totals(counts_df, by, ["value"], {"upto": F.col("n")})
        .groupBy(*by)
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )


def box_statistics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles, fences, whiskers, outlier count and notch of each group.

    ``counts_df`` holds the count ``n`` of each ``value``. Rows with a null value or grouping key
    are dropped.
    """
    counts_df = checkpoint(counts_df.dropna(subset=[*by, "value"]))
    iqr = F.col("q3") - F.col("q1")
    fences_df = quartiles(counts_df, by).withColumns(
        {
            "lower_bound": F.col("q1") - FENCE_IQR_MULTIPLIER * iqr,
            "upper_bound": F.col("q3") + FENCE_IQR_MULTIPLIER * iqr,
        }
    )
    value = F.col("value").cast("double")
    is_inlier = value.between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        lookup_join(counts_df, checkpoint(fences_df), by, spread_by="value")
        .groupBy(*fences_df.columns)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .withColumn("notch", NOTCH_IQR_MULTIPLIER * iqr / F.sqrt("n"))
    )
