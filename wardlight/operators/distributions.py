"""Histograms, kernel density estimates and mean confidence intervals for numeric columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import ratio_or_zero
from wardlight.operators.counting import (
    Columns,
    aggregate_per_column,
    value_counts,
    with_column_totals,
)
from wardlight.schema import OUTCOME
from wardlight.session import checkpoint

Z_SCORE_95 = 1.96
TAIL_BANDWIDTHS = 3
NEGLIGIBLE_DENSITY = 1e-12


def _numeric_value_counts(
    df: DataFrame, columns: Columns, by: Sequence[str] = ()
) -> DataFrame:
    counts_df = value_counts(df, columns, by=by).filter(F.isnotnull("value"))
    return checkpoint(counts_df.withColumn("value", F.col("value").cast("double")))


def histograms(df: DataFrame, columns: Columns, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram from each column's min to its max, including empty bins."""
    counts_df = _numeric_value_counts(df, columns)
    bounds = [F.min("value").alias("low"), F.max("value").alias("high")]
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(ratio_or_zero(bins * (F.col("value") - low), span)), F.lit(bins - 1)
    )
    binned_df = (
        with_column_totals(counts_df, bounds)
        .withColumn("bin_no", bin_index.cast("int"))
        .drop("value")
    )
    empty_bins_df = counts_df.groupBy("column_name").agg(*bounds, F.lit(0).alias("n"))
    empty_bins_df = empty_bins_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(
            F.col("column_name").alias("feature"),
            "bin_no",
            (low + F.col("bin_no") * span / bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * span / bins).alias("bin_high"),
        )
        .agg(F.sum("n").alias("n"))
    )


def class_kernel_densities(
    cohort: DataFrame, columns: Columns, n_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density per column and outcome, with Scott's rule for the bandwidth.

    Kernels are summed over distinct values weighted by their counts, not over rows. Each class is
    normalised independently, and classes with fewer than two distinct values are omitted.
    """
    value = F.col("value")
    n = F.col("n")
    total_rows = F.col("rows")
    counts_df = with_column_totals(
        _numeric_value_counts(cohort, columns, [OUTCOME]),
        [
            F.sum(n).alias("rows"),
            (F.sum(n * value) / F.sum(n)).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ],
        [OUTCOME],
    ).filter(F.col("low") < F.col("high"))
    stddev = F.sqrt(F.sum(n * (value - F.col("mean")) ** 2) / (F.sum(n) - 1))
    counts_df = with_column_totals(
        counts_df, [(stddev * F.sum(n) ** -0.2).alias("h")], [OUTCOME]
    )

    bandwidth = F.col("h")
    start = F.col("low") - TAIL_BANDWIDTHS * bandwidth
    end = F.col("high") + TAIL_BANDWIDTHS * bandwidth
    z = (F.col("x") - value) / bandwidth
    density = F.sum(
        n * F.exp(-0.5 * z * z) / (total_rows * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        counts_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .withColumn("x", start + F.col("point_no") * (end - start) / (n_points - 1))
        .groupBy(F.col("column_name").alias("feature"), OUTCOME, "point_no", "x")
        .agg(
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density")
        )
    )


def mean_confidence_intervals(
    df: DataFrame, columns: Columns, by: Sequence[str]
) -> DataFrame:
    """Compute each column's ``mean`` per group, with a normal-approximation 95% confidence interval."""
    n, mean = F.count("value"), F.avg("value")
    margin = F.zeroifnull(F.try_divide(Z_SCORE_95 * F.stddev_samp("value"), F.sqrt(n)))
    aggs = [
        n.alias("n"),
        mean.alias("mean"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    ]
    return aggregate_per_column(df, columns, aggs, by)
