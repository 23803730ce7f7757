"""Per-column distribution drift between the training data and a later cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.cohort import TEST, TRAIN, dataset_count_aggs, union_train_test
from wardlight.operators.counting import (
    reindex_by_column_name,
    value_counts,
    with_column_totals,
)
from wardlight.operators.ordering import with_running_totals
from wardlight.operators.quality import require_matching_columns
from wardlight.schema import MISSING_MARKER
from wardlight.session import checkpoint

_ROW_COUNT_COLUMNS = {dataset: f"{dataset}_rows" for dataset in (TRAIN, TEST)}


def column_drift(
    train_df: DataFrame, test_df: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's missing rates, ``unseen_rows`` in test and a ``distance`` from 0 to 1.

    For ``numeric_columns``, this is the Kolmogorov-Smirnov distance between the non-missing values.
    For other columns it is the total variation distance, treating missing as its own category. The
    distance is null if either dataset has no values to compare. Each input is scanned once.
    """
    require_matching_columns(train_df, test_df)
    missing_marker = F.lit(MISSING_MARKER)
    column_map = {
        name: F.nullif(F.col(name).cast("string"), missing_marker)
        for name in train_df.columns
    }
    counts_df = checkpoint(
        value_counts(
            union_train_test(train_df, test_df), column_map, dataset_count_aggs()
        )
    )
    is_missing = F.isnull("value")
    is_numeric = F.col("column_name").isin(*numeric_columns)

    def count_rows_where(dataset: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(_ROW_COUNT_COLUMNS[dataset])).otherwise(0))

    summary_df = counts_df.groupBy("column_name").agg(
        *(
            F.try_divide(count_rows_where(dataset, is_missing), F.sum(name)).alias(
                f"{dataset}_missing_share"
            )
            for dataset, name in _ROW_COUNT_COLUMNS.items()
        ),
        count_rows_where(
            TEST, ~is_missing & (F.col(_ROW_COUNT_COLUMNS[TRAIN]) == 0)
        ).alias("unseen_rows"),
    )
    distances_df = _ks_distance(counts_df.filter(is_numeric & ~is_missing)).union(
        _total_variation_distance(counts_df.filter(~is_numeric))
    )
    drift_df = summary_df.join(distances_df, "column_name", "left")
    return reindex_by_column_name(drift_df, train_df.columns).fillna({"unseen_rows": 0})


def _abs_proportion_diff() -> Column:
    train_share, test_share = (
        F.try_divide(name, f"{name}_total") for name in _ROW_COUNT_COLUMNS.values()
    )
    return F.abs(train_share - test_share)


def _ks_distance(counts_df: DataFrame) -> DataFrame:
    order_by = [F.col("value").cast("double"), "value"]
    count_columns = {name: F.col(name) for name in _ROW_COUNT_COLUMNS.values()}
    cumulative_df = with_running_totals(
        counts_df, ["column_name"], order_by, count_columns
    )
    return cumulative_df.groupBy("column_name").agg(
        F.max(_abs_proportion_diff()).alias("distance")
    )


def _total_variation_distance(counts_df: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(f"{name}_total") for name in _ROW_COUNT_COLUMNS.values()
    ]
    by_column = with_column_totals(counts_df, totals).groupBy("column_name")
    return by_column.agg((F.sum(_abs_proportion_diff()) / 2).alias("distance"))
