"""Tests for distributed running totals and related operators when groups span many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, collect_by_key, get_physical_plan
from wardlight.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    top_k_per_group,
    with_position,
)
from wardlight.operators.quantiles import quartiles
from wardlight.plans import monitoring, monitoring_sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows():
    rng = np.random.default_rng(3)
    groups = rng.choice(["hot"] * 12 + ["a", "z", None], 3000)
    counts = rng.integers(1, 9, 3000)
    return pd.DataFrame({"group": groups, "value": rng.permutation(3000), "n": counts})


def test_running_totals_match_cumsum_and_split_skewed_groups(spark, rows):
    df = spark.createDataFrame(rows, "group string, value long, n long")
    totals = with_running_totals(
        df, ["group"], [F.desc("value")], {"upto": F.col("n")}
    ).toPandas()
    totals = totals.sort_values("value", ascending=False)
    by_group = totals.groupby("group", dropna=False).n
    assert len(totals) == len(rows)
    assert totals.upto.tolist() == by_group.cumsum().tolist()
    assert totals.upto_total.tolist() == by_group.transform("sum").tolist()
    assert totals[SLICE_COLUMN].value_counts().max() < len(rows) / 4


def test_with_position_handles_empty_input(spark):
    assert (
        with_position(spark.range(5).where("id < 0"), [], ["id"], "place").collect()
        == []
    )


def test_weighted_quartiles_match_numpy_on_repeated_values(spark, rows):
    rows = rows.dropna()
    actual = collect_by_key(quartiles(spark.createDataFrame(rows), ["group"]), "group")
    for group, group_rows in rows.groupby("group"):
        expected = np.percentile(
            np.repeat(group_rows.value, group_rows.n), [25, 50, 75]
        )
        assert actual[group][1:] == pytest.approx(expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", F.col("id") % 2)
    top_df = top_k_per_group(df, ["group"], [F.desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert sorted(collect_by_key(top_df, "id")) == [996, 997, 998, 999]


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            monitoring.capacity_worklist, monitoring_sql.DAILY_WORKLIST, id="worklist"
        ),
    ],
)
def test_ranking_jobs_match_sql_across_partitions(spark, awkward_dir, job, statement):
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)
