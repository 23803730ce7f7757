"""Tests for the physical plan properties that keep jobs efficient on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, values
from wardlight.functions.lookups import map_lookup
from wardlight.models.linear import LinearModel
from wardlight.operators import joins
from wardlight.operators.prediction_log import deduplicate_predictions
from wardlight.plans import (
    associations,
    features,
    risk_tables,
)
from wardlight.schema import PREDICTION_SCHEMA
from wardlight.sources.tables import read_table, read_test, read_table_stream

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(risk_tables.risk_by_demographics(spark, small_dir))
    assert get_plan_operators(plan).count("Scan") == 1
    assert get_scanned_columns(plan) == {"race", "gender", "age", "readmitted"}
    assert re.search(r"PushedFilters: .*In\(readmitted", plan)


def test_saved_model_scores_and_explains_without_shuffle(spark, small_dir):
    model = LinearModel.from_table(read_table(spark, small_dir, "model_weights"))
    encounters_df = read_test(spark, small_dir)
    explained_df = model.explain(
        model.score(encounters_df), model.background(encounters_df), top=10
    )
    operators = set(get_plan_operators(get_physical_plan(explained_df)))
    assert operators <= {"Scan", "ColumnarToRow", "Project", "Generate"}


def test_correlation_matrix_aggregates_before_explode(spark, small_dir):
    operators = get_plan_operators(
        get_physical_plan(associations.correlation_matrix(spark, small_dir))
    )
    from_scan = operators[operators.index("Scan") :]
    assert "Generate" not in from_scan[: from_scan.index("Exchange")]


def test_skewed_join_is_salted_when_totals_cannot_be_broadcast(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plan = get_physical_plan(associations.association_matrix(spark, small_dir))
    assert "hashpartitioning(_salt" in plan


def test_streaming_deduplication_uses_no_python_operators(spark, small_dir):
    stream_df = read_table_stream(spark, small_dir, "predictions", PREDICTION_SCHEMA)
    operators = get_plan_operators(
        get_physical_plan(deduplicate_predictions(stream_df, "label"))
    )
    assert operators.count("StreamingDeduplicate") == 1
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


def test_large_map_lookup_uses_hash_buckets(spark):
    squares = {f"é{number}": number**2 for number in range(500)}
    result_df = spark.range(498, 501).select(
        map_lookup(F.concat(F.lit("é"), "id"), squares, "long")
    )
    assert "crc32" in get_physical_plan(result_df)
    assert values(result_df.toDF("square"), "square") == [498**2, 499**2, None]
