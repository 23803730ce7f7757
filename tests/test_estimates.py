"""Tests that sketch-based and resampled estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key
from wardlight.operators import profiling
from wardlight.plans import data_quality, monitoring


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_logged_predictions(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/predictions.parquet").drop_duplicates()


def average_precision(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return np.mean(
        [is_positive[scores >= score].mean() for score in scores[is_positive]]
    )


def test_approx_profile_is_within_tolerance_of_exact_profile(spark, data_dir):
    encounters = pd.read_parquet(f"{data_dir}/encounters.parquet")
    profile = collect_by_key(
        data_quality.approx_column_profile(spark, data_dir), "column_name"
    )
    assert list(profile) == list(encounters.columns)
    for name, row in profile.items():
        non_null = encounters[name].dropna()
        assert row.non_null_count == len(non_null)
        assert row.distinct_estimate == pytest.approx(non_null.nunique(), rel=0.05)
        if non_null.dtype == object:
            assert (row.q1, row.q2, row.q3) == (None, None, None)
            continue
        for quantile, value in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            ranks = np.flatnonzero(np.sort(non_null) == value) + 1
            assert (
                np.abs(ranks - quantile * len(non_null)).min()
                <= 0.01 * len(non_null) + 1
            )


def test_all_null_column_has_null_quartiles(spark):
    df = spark.range(3).select(F.lit(None).cast("int").alias("days"))
    assert tuple(profiling.approx_profile_columns(df).first()) == (
        "days",
        0,
        0,
        None,
        None,
        None,
    )


def test_approx_profile_supports_string_only_table(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "ward string")
    assert tuple(profiling.approx_profile_columns(df).first()) == (
        "ward",
        2,
        2,
        None,
        None,
        None,
    )


def test_capacity_thresholds_bracket_target_count_with_ties(spark, data_dir):
    predictions = read_logged_predictions(data_dir).dropna(subset="p2")
    thresholds = monitoring.approx_capacity_thresholds(spark, data_dir).collect()
    assert len(thresholds) == 4 * predictions.model.nunique()
    for row in thresholds:
        p2 = predictions.p2[predictions.model == row.model]
        target = len(p2) * row.capacity_pct / 100
        tolerance = 0.001 * len(p2) + 1
        assert row.n == len(p2) and row.threshold in set(p2)
        assert row.rows_above == (p2 > row.threshold).sum() <= target + tolerance
        assert row.rows_at_or_above == (p2 >= row.threshold).sum() >= target - tolerance
