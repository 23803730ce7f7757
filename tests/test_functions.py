"""Tests for column expressions on hand-picked values. Malformed codes and lines are synthetic."""

import csv
import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import values
from wardlight.functions.arithmetic import clipped_ratio
from wardlight.functions.care_context import payer_group
from wardlight.functions.dates import utc_date
from wardlight.functions.diagnoses import disease_category
from wardlight.functions.probabilities import (
    predicted_class,
    route_by_confidence,
    softmax,
)
from wardlight.functions.randomness import random_fraction
from wardlight.functions.statistics import chi_square_p_value, pearson, sample_skewness
from wardlight.functions.text import sanitize_name, concat_sorted


def assert_expression_maps(spark, schema: str, expression, expected: dict) -> None:
    df = spark.createDataFrame([(value,) for value in expected], schema)
    assert dict(zip(expected, values(df, expression))) == expected


def test_disease_category_ranges_match_only_valid_decimal_codes(spark):
    expected = {
        "250": "Diabetes",
        "250.00": "Diabetes",
        "250.83": "Other",
        "139.5": "Other",
        " 414 ": "Circulatory",
        "4.28E+02": "Circulatory",
        "245": "Endocrine_Metabolic_Other",
        "E909": "External_Supplemental",
        "v57": "External_Supplemental",
        " V57": "Other",
        "1d": "Other",
        "414\n": "Other",
        "?": "Other",
        " no_diag": "None",
        None: "None",
    }
    assert_expression_maps(
        spark, "code string", disease_category(F.col("code")), expected
    )


def test_payer_group_uses_first_matching_substring(spark):
    expected = {
        None: "Unknown",
        "unknown": "Unknown",
        "unknown ": "Commercial",
        "md/mc": "Medicare",
        "MD": "Medicaid",
        "HM": "Commercial",
        "SP": "Self_Pay",
        "?": "Other_Insurance",
    }
    assert_expression_maps(spark, "payer_code string", payer_group(), expected)


def test_sanitize_name_returns_valid_identifiers(spark):
    expected = {
        "age_[70-80)": "age__70_80",
        "30 days": "f_30_days",
        "外科": "feature",
        "_a_": "a",
    }
    assert_expression_maps(spark, "name string", sanitize_name(F.col("name")), expected)


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    assert_expression_maps(
        spark, "micros long", utc_date(F.timestamp_micros("micros")), expected
    )


def test_concat_sorted_deduplicates_only_when_distinct(spark):
    rows = [("b", "a", "b"), (None, "a", "a"), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    assert values(df, concat_sorted("xyz", "_")) == ["a_b_b", "a_a", ""]
    assert values(df, concat_sorted("xyz", " + ", distinct=True)) == ["a + b", "a", ""]


def test_clipped_ratio_clips_divisor_and_propagates_null(spark):
    df = spark.createDataFrame([(6, 4), (6, 0), (6, -2), (6, None)], "a int, b int")
    assert values(df, clipped_ratio(df.a, df.b)) == [1.5, 6, 6, None]


def test_ties_resolve_to_lowest_class_and_null_scores_route_to_review(spark):
    rows = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.1, 0.8), (0.9, None, 0.1)]
    df = spark.createDataFrame(rows, "p0 double, p1 double, p2 double")
    assert values(df, predicted_class()) == [0, 1, 2, None]
    assert values(df, route_by_confidence()) == ["review", "review", "auto", "review"]


def test_softmax_is_numerically_stable_for_extreme_scores(spark):
    df = spark.createDataFrame([(1e9, 1e9, -1e9)], "a double, b double, c double")
    assert tuple(df.select(*softmax("abc")).first()) == (0.5, 0.5, 0.0)


def test_chi_square_p_value_matches_closed_forms(spark):
    df = spark.createDataFrame(
        [(3.0, 1), (3.0, 2), (0.0, 0), (1e6, 4)], "chi2 double, dof int"
    )
    expected = [math.erfc(math.sqrt(1.5)), math.exp(-1.5), 1.0, 0.0]
    assert values(df, chi_square_p_value(df.chi2, df.dof)) == pytest.approx(expected)


def test_skewness_is_bias_corrected_and_constants_have_null_correlation(spark):
    skewed = [0, 0, 0, 1, 2, 40]
    df = spark.createDataFrame([(x, 7) for x in skewed], "x int, constant int")
    skew_exprs = [sample_skewness(df.x), sample_skewness(df.constant)]
    actual = tuple(df.agg(*skew_exprs, *pearson("x", "constant")).first())
    assert actual == (pytest.approx(pd.Series(skewed).skew()), 0.0, 6, None)


def test_random_fraction_is_uniform_and_independent_across_purposes(spark):
    random_cols = [
        random_fraction(purpose, 42, "id").alias(purpose) for purpose in "ab"
    ]
    samples = spark.range(20_000).select("id", *random_cols).toPandas()
    assert np.histogram(samples.a, 10, (0, 1))[0] == pytest.approx([2000] * 10, rel=0.1)
    assert (samples.corr() - np.eye(3)).abs().max().max() < 0.03
