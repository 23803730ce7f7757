"""Tests that correlations merged from partial aggregates match those of the full table."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from wardlight.operators.association import pearson_matrix


@pytest.mark.parametrize("tasks", [1, 7])
def test_pearson_matrix_matches_pandas_with_nulls_constants_and_large_values(
    spark, tasks
):
    rng = np.random.default_rng(1)
    ascending = np.sort(rng.normal(size=500))
    noise = rng.integers(0, 9, 500)
    pdf = pd.DataFrame(
        {
            "rising": ascending,
            "far_out": np.round(3 * ascending) + noise,
            "late": np.where(ascending > 0.5, noise - ascending, np.nan),
            "constant_when_late": np.where(ascending > 0.5, 0.1, noise),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    expected = pdf.corr()
    is_present = pdf.notna().astype(int)
    arrow_table = pa.Table.from_pandas(pdf.assign(far_out=pdf.far_out + 1e9))
    df = spark.createDataFrame(arrow_table).repartitionByRange(tasks, "rising")

    matrix = pearson_matrix(df, df.columns).collect()
    assert len(matrix) == expected.size
    for a, b, n, correlation in matrix:
        assert n == is_present[a] @ is_present[b]
        expected_corr = expected[a][b]
        assert correlation == (
            None if np.isnan(expected_corr) else pytest.approx(expected_corr, abs=1e-7)
        )
