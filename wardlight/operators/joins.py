"""Lookup joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import map_lookup
from wardlight.schema import ENCOUNTER_ID

BROADCAST_BYTES = 32 << 20
INLINE_BYTES = 256 << 10
NUM_SALT_BUCKETS = 1024

_ROW_OVERHEAD_BYTES = 48


def _estimated_bytes(df: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates the size of the rows in a hash table."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    return F.zeroifnull(F.sum(row_bytes))


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so neither side is broadcast.

    Spark greatly underestimates the in-memory size of a few columns selected from a wide, well
    compressed table. Without the hint, it collects millions of such rows on the driver.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table of any size, salting the join key to spread skew across tasks.

    The salt is derived from the ``spread_by`` column, which must vary within a key. Each lookup row
    is replicated only for the salts that occur with its key, so rare keys add no overhead. Pass
    ``keys_df`` to read the ``on`` and ``spread_by`` columns of ``df`` from a cheaper plan.
    """
    # Hashing the join key into the salt lets the sort resolve most comparisons on the salt alone.
    salt = F.xxhash64(
        *on, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    ).alias("_salt")
    salted_keys_df = (df if keys_df is None else keys_df).select(*on, salt).distinct()
    salted_lookup_df = with_shuffle_hint(
        salted_keys_df.join(with_shuffle_hint(lookup_df), list(on))
    )
    return (
        df.select("*", salt)
        .join(salted_lookup_df, ["_salt", *on], "left")
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small, otherwise a salted join."""
    if lookup_df.agg(_estimated_bytes(lookup_df)).first()[0] <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), "left")
    return salted_join(df, lookup_df, on, spread_by)


def map_values_from_lookup(
    df: DataFrame,
    mapping_df: DataFrame,
    columns: Mapping[str, Column],
    row_id: str = ENCOUNTER_ID,
) -> DataFrame:
    """Replace each named column with its mapped string value, or null if there is no match.

    ``mapping_df`` has three columns: column name, source value and mapped value. The strategy for
    each column depends on the estimated size of its entries. Up to ``INLINE_BYTES`` they are
    inlined as literals, which avoids one join per column on wide rows. Up to ``BROADCAST_BYTES``
    they are broadcast. Anything larger uses a salted join.
    """
    entries_df = mapping_df.toDF("name", "value", "translation").filter(
        F.col("name").isin(*columns)
    )
    lookup_sizes = (
        entries_df.groupBy("name").agg(_estimated_bytes(entries_df)).collect()
    )
    large_lookups = {name: size for name, size in lookup_sizes if size > INLINE_BYTES}
    mapped_columns = _inline_lookups(
        entries_df, {n: c for n, c in columns.items() if n not in large_lookups}
    )

    joined_df = df
    for name, size in sorted(large_lookups.items()):
        join_key = f"_{name}_value"
        result_column = f"_{name}_translation"
        lookup_df = (
            entries_df.filter(F.col("name") == name)
            .drop("name")
            .toDF(join_key, result_column)
        )
        joined_df = joined_df.withColumn(join_key, columns[name])
        if size <= BROADCAST_BYTES:
            joined_df = joined_df.join(F.broadcast(lookup_df), join_key, "left")
        else:
            keys_df = df.withColumn(join_key, columns[name])
            joined_df = salted_join(joined_df, lookup_df, [join_key], row_id, keys_df)
        mapped_columns[name] = F.col(result_column)
    return joined_df.withColumns(mapped_columns).select(*df.columns)


def _inline_lookups(
    entries_df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, Column]:
    """Collect the mapping entries and return a literal lookup expression for each column."""
    mappings = {name: {} for name in columns}
    for name, value, mapped_value in (
        entries_df.filter(F.col("name").isin(*columns)).dropna().collect()
    ):
        mappings[name][value] = mapped_value
    return {
        name: map_lookup(value, mappings[name], "string")
        for name, value in columns.items()
    }
