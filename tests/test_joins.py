"""Tests that all lookup join strategies return the same rows and that salting spreads hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, values
from wardlight.operators import joins

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def stays(spark):
    """Return skewed encounters: half share one hot join key and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 7 > 0, (row_id % 40).cast("string")
    )
    return spark.range(4000).select(row_id.alias("encounter_id"), key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "H"),
        ("unused", "U"),
        ("3", None),
        *((str(k), f"n{k}") for k in range(9, 30)),
    ]
    return spark.createDataFrame(rows, "key string, meaning string")


def test_salted_join_matches_left_join_and_spreads_hot_key(stays, lookup):
    joined_df = joins.salted_join(stays, lookup, ["key"], "encounter_id")
    assert_same_rows(joined_df, stays.join(lookup, "key", "left"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("meaning").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 600


@pytest.mark.parametrize(
    "limit, is_broadcast", [(joins.BROADCAST_BYTES, True), (100, False)]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    monkeypatch, stays, lookup, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined_df = joins.lookup_join(stays, lookup, ["key"], "encounter_id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, stays.join(lookup, "key", "left"))


@pytest.mark.parametrize(
    "exceeded, join",
    [
        ([], None),
        (["INLINE_BYTES"], "BroadcastHashJoin"),
        (["INLINE_BYTES", "BROADCAST_BYTES"], "SortMergeJoin"),
    ],
)
def test_value_mapping_matches_across_inline_broadcast_and_salted_strategies(
    monkeypatch, stays, lookup, exceeded, join
):
    for limit_name in exceeded:
        monkeypatch.setattr(joins, limit_name, 0)
    mapping_df = lookup.select(F.lit("key"), "*")
    mapped_df = joins.map_values_from_lookup(stays, mapping_df, {"key": F.col("key")})
    plan = get_physical_plan(mapped_df)
    assert join in plan if join else "Join" not in plan
    expected_df = stays.join(lookup, "key", "left").select(
        "encounter_id", lookup.meaning.alias("key")
    )
    assert_same_rows(mapped_df, expected_df)
