"""Tests that splits, folds and samples are exactly sized, random and independent of data layout."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from wardlight.plans import sampling


@pytest.fixture
def cohort(spark):
    """Return a cohort with a majority class, a minority class, a single-row class and null labels."""
    row_id = F.col("id")
    label = F.when(row_id == 5, 2).when(row_id % 100 == 0, 1).when(row_id % 1001 > 0, 0)
    return spark.range(50_003).select(
        row_id.alias("encounter_id"), label.alias("label")
    )


def test_unstratified_split_rounds_test_size_up(spark, awkward_dir):
    split_pdf = sampling.unstratified_split(
        spark, awkward_dir, test_share=0.333
    ).toPandas()
    assert split_pdf.dataset.value_counts().to_dict() == {"train": 600, "test": 300}


def test_background_sample_is_numbered_and_capped_at_table_size(spark, awkward_dir):
    sample = sampling.sample_background_data(spark, awkward_dir).toPandas()
    assert sorted(sample.sample_no) == list(range(1, 201))
    assert sample.encounter_id.is_unique
    assert sample.encounter_id.mean() == pytest.approx(450, abs=60)
    assert sampling.sample_background_data(spark, awkward_dir, size=1000).count() == 900
