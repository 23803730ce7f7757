"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.session import checkpoint, get_shuffle_partitions

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"

# Round statistics to this many decimals so that floating-point error does not break ties.
TIE_DECIMALS = 12


def with_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    increments: Mapping[str, Column],
) -> DataFrame:
    """Add each increment's running sum as ``<name>`` and its group total as ``<name>_total``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned by
    the sort order and each partition is summed independently, starting from a carry row that holds
    the sum of the preceding partitions. Only one row per partition is gathered for each group.
    ``order`` must break all ties. The partition id is kept in the result as ``SLICE_COLUMN``.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned_df = checkpoint(
        frame.withColumns(dict(increments))
        .repartitionByRange(*by, *order)
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = (
        partitioned_df.groupBy(*by, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in increments))
        .select(
            *by,
            SLICE_COLUMN,
            F.lit(True).alias("_is_carry"),
            *(F.sum(name).over(preceding_window).alias(name) for name in increments),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in increments
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(F.desc_nulls_last("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_columns = [*increments, *(f"{name}_total" for name in increments)]
    return (
        partitioned_df.unionByName(carry_df, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(frame.sparkSession), SLICE_COLUMN)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in output_columns}
        )
        .filter(F.isnull("_is_carry"))
        .drop("_is_carry")
    )


def with_position(
    frame: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number per group as ``name`` and the group size as ``<name>_total``."""
    return with_running_totals(frame, by, order, {name: F.lit(1).cast("long")}).drop(
        SLICE_COLUMN
    )


def top_k_per_group(
    frame: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits every group to
    ``k`` rows per task before the shuffle, so a large group is never sent in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        frame.withColumn("_place", row_number)
        .filter(F.col("_place") <= k)
        .drop("_place")
    )


def global_rank(*order: Column | str) -> Column:
    """Return a 1-based rank over a whole summary table, e.g. one row per model or column."""
    return F.row_number().over(Window.orderBy(*order))
