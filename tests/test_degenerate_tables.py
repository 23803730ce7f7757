"""Tests that reports keep their shape for empty tables and all-null columns."""

import pytest

from tests.helpers import (
    collect_by_key,
    make_encounter,
    values,
    write_train_test_tables,
)
from wardlight.operators.quality import DataQualityError
from wardlight.plans import (
    associations,
    data_quality,
    distributions,
    preprocessing,
    sampling,
)
from wardlight.schema import text_columns


@pytest.fixture
def empty_dir(tmp_path):
    return write_train_test_tables(tmp_path, [])


@pytest.mark.parametrize(
    "job, rows, column, value",
    [
        (data_quality.column_profile, 50, "missing_pct", None),
        (data_quality.iqr_outliers, 9, "outlier_count", 0),
        (data_quality.quality_gates, 8, "passed", True),
        (associations.correlation_matrix, 81, "correlation", None),
        (associations.association_matrix, 196, "cramers_v", 0.0),
        (associations.selection_threshold_sweep, 3000, "n_kept", 0),
        (sampling.stratified_split, 0, "dataset", None),
        (preprocessing.skew_transform_audit, 8, "skew_before", None),
    ],
)
def test_report_is_complete_for_empty_table(spark, empty_dir, job, rows, column, value):
    assert values(job(spark, empty_dir), column) == [value] * rows


def test_every_feature_is_reported_when_no_outcome_is_valid(spark, tmp_path, folder):
    encounters = [
        make_encounter(1, readmitted="no"),
        make_encounter(2, readmitted=None),
    ]
    data_dir = write_train_test_tables(tmp_path / "data", encounters)
    chi_square_rows = associations.chi_square_tests(spark, data_dir).collect()
    assert [row[1:] for row in chi_square_rows] == [(0, 0, 0, 1, 0, False, False)] * 36
    influence = associations.feature_influence(spark, data_dir).collect()
    assert [row[1:] for row in influence] == [(None, None, None, None, 0)] * 13
    decisions = values(
        associations.chi_square_selection(spark, data_dir, folder.root), "decision"
    )
    assert sorted(decisions) == ["failed"] * 34 + ["protected"] * 2
    assert text_columns(folder.read("train")) == ["gender", "a1cresult", "readmitted"]


def test_reports_handle_all_null_columns(spark, tmp_path):
    data_dir = write_train_test_tables(
        tmp_path, [make_encounter(1, race=None, num_procedures=None)]
    )
    race_result = collect_by_key(
        associations.chi_square_tests(spark, data_dir), "feature"
    )["race"]
    assert (
        race_result.n,
        race_result.dof,
        race_result.p_value,
        race_result.cramers_v,
    ) == (0, 0, 1.0, 0.0)
    matrix = collect_by_key(
        associations.association_matrix(spark, data_dir), "column_a", "column_b"
    )
    assert (matrix["race", "age"].n, matrix["age", "age"].n) == (0, 1)
    assert {cell.cramers_v for cell in matrix.values()} == {0.0}
    outliers = collect_by_key(
        data_quality.iqr_outliers(spark, data_dir), "column_name"
    )["num_procedures"]
    assert (outliers.q1, outliers.outlier_count) == (None, 0)
    histograms_df = distributions.count_histograms(spark, data_dir)
    assert "num_procedures" not in values(histograms_df, "feature")
