"""Tests for one-hot encoding and category support on small, hand-written tables."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from wardlight.operators import support
from wardlight.operators.feature_gates import compute_feature_checks
from wardlight.operators.quality import DataQualityError
from wardlight.operators.support import SupportRule


def make_wards_df(spark, names):
    rows = [(encounter_id, name, 2) for encounter_id, name in enumerate(names)]
    return spark.createDataFrame(rows, "encounter_id long, ward string, days int")


def test_feature_checks_reject_mismatched_columns_and_unknown_labels(spark):
    train_df = make_wards_df(spark, "ab").withColumn("label", F.lit(1))
    with pytest.raises(DataQualityError, match="differ in name: days"):
        compute_feature_checks(train_df, train_df.drop("days"))
    with pytest.raises(DataQualityError, match="labels other than"):
        compute_feature_checks(train_df, train_df.withColumn("label", F.lit(3)))


def test_one_train_row_is_remapped_to_fallback_category(spark):
    train_df = make_wards_df(spark, "aaabbcc")
    test_df = make_wards_df(spark, "az")
    rules = [SupportRule("ward")]
    fitted = support.fit_support(train_df, rules)
    report = support.support_report(test_df, fitted, rules)
    mapped_df = support.apply_support(train_df, fitted, rules)
    expected_df = make_wards_df(spark, [*"aaabb", "ward_Other", "c"])
    assert_same_rows(
        support.ensure_fallback_rows(mapped_df, report, rules), expected_df
    )
    assert values(support.apply_support(test_df, fitted, rules), "ward") == [
        "a",
        "ward_Other",
    ]
