"""Value counts and aggregations over many columns in a single scan.

Rows are unpivoted and partially aggregated in the same stage, so only distinct values are
shuffled. Even a heavily skewed value contributes just one row per task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import name_at
from wardlight.session import union_all
from wardlight.sources.tables import create_small_dataframe

Columns = Mapping[str, Column] | Iterable[str]


def to_column_map(columns: Columns) -> dict[str, Column]:
    """Convert column names, or a mapping of names to expressions, to a dict of expressions."""
    if isinstance(columns, Mapping):
        return dict(columns)
    return {name: F.col(name) for name in columns}


def aggregate_per_column(
    df: DataFrame, columns: Columns, aggs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``value`` and compute ``aggs`` per ``column_name`` and ``by`` group.

    The columns must share a type. The size of the generated code does not grow with their number.
    """
    column_map = to_column_map(columns)
    unpivoted_df = df.select(
        "*", F.posexplode(F.array(*column_map.values())).alias("_column", "value")
    )
    aggregated_df = unpivoted_df.groupBy("_column", *by).agg(*aggs)
    return aggregated_df.select(
        name_at(column_map, F.col("_column")).alias("column_name"),
        *aggregated_df.columns[1:]
    )


def value_counts(
    df: DataFrame,
    columns: Columns,
    extra_aggs: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count ``n`` and ``extra_aggs`` per ``column_name``, ``by`` group and ``value``.

    Null is counted as a value.
    """
    return aggregate_per_column(
        df, columns, [F.count("*").alias("n"), *extra_aggs], [*by, "value"]
    )


def reindex_by_column_name(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reindex ``df`` on ``column_name`` to match ``columns``, with nulls for any that are missing."""
    name_rows = [{"column_name": name} for name in columns]
    names_df = create_small_dataframe(df.sparkSession, name_rows, "column_name string")
    return names_df.join(F.broadcast(df), "column_name", "left")


def with_column_totals(
    counts_df: DataFrame, aggs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a ``value_counts`` result per ``column_name`` and join the totals back to its rows.

    The totals are broadcast with one row per column and ``by`` group, so ``by`` must have a fixed
    set of values, such as the outcome classes.
    """
    join_keys = ["column_name", *by]
    return counts_df.join(
        F.broadcast(counts_df.groupBy(*join_keys).agg(*aggs)), join_keys
    )


def with_top_flag(counts_df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Add ``is_top``, which flags each column's most frequent values, with ties in code point order.

    ``limits`` sets how many values to flag per column; in a column without a limit, all are
    flagged. Each task emits only its local top N, and the limits bound the size of the broadcast.
    """
    if not limits:
        return counts_df.withColumn("is_top", F.lit(True))
    column_name = F.col("column_name")
    top_n_dfs = [
        counts_df.filter(column_name == name).orderBy(F.desc("n"), "value").limit(limit)
        for name, limit in limits.items()
    ]
    top_values_df = union_all(top_n_dfs).select(
        column_name, "value", F.lit(True).alias("is_top")
    )
    return counts_df.join(
        F.broadcast(top_values_df), ["column_name", "value"], "left"
    ).withColumn("is_top", F.isnotnull("is_top") | ~column_name.isin(*limits))
