"""Tests that source mixing reaches target sizes through full epochs and weighted sampling."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpus import make_df, with_conflicting_columns
from wardlight.llm.jobs import source_mix, assign_weights_round_robin
from wardlight.llm.jobs_sql import SOURCE_TARGETS_SQL
from wardlight.llm.mixing import mix_sources


def run_mix_sources(spark, rows, weights: dict, **options) -> list:
    docs_df = make_df(
        spark, rows, "doc_id long, source string, size long, quality double"
    )
    weights_df = make_df(spark, weights.items(), "source string, weight double")
    return mix_sources(
        with_conflicting_columns(docs_df), weights_df, **options
    ).collect()


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sizes, copies = [row.size or 0 for row in source_rows], [
            row.copies for row in source_rows
        ]
        assert (
            abs(sum(n * c for n, c in zip(sizes, copies)) - source_rows[0].target)
            <= max(sizes) / 2
        )
        assert max(copies) <= min(min(copies) + 1, 2)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, like_a_cluster):
    counts = {"a": 10, "b": 90, None: 200, "hot": 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, source, 10, 1.0) for i, source in enumerate(sources)]
    # The budget is 9,000 and "a" is capped at 200. "b" exceeds its cap of 1,800 only after the
    # excess from "a" is redistributed.
    weights = {"a": 20.0, "b": 2.0, None: 2.0, "hot": 3.0}
    results = run_mix_sources(spark, rows, weights)
    targets = {row.source: row.target for row in results}
    assert targets == pytest.approx({"a": 200, "b": 1800, None: 2800, "hot": 4200})
    assert_near_targets(results)
    assert all(row.key == row.weight == "own" for row in results)
    shuffled = random.Random(0).sample(rows, len(rows))
    assert Counter(run_mix_sources(spark, shuffled, weights)) == Counter(results)


def test_sampling_is_weighted_by_quality(spark):
    rows = [(i, "a", 1, 3.0 if i % 2 else 1.0) for i in range(20_000)]
    results = run_mix_sources(spark, rows, {"a": 1.0}, budget=0.3)
    unsampled_counts = Counter(row.quality for row in results if not row.copies)
    assert unsampled_counts.total() == 14_000
    assert unsampled_counts[3.0] / 10_000 == pytest.approx(
        (unsampled_counts[1.0] / 10_000) ** 3, abs=0.02
    )


def test_edge_case_rows_get_expected_copy_counts(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, math.nan),
        (3, "a", 10, -1.0),
        (None, "a", 10, 1.0),
    ]
    rows += [
        (4, "a", 5, 1.0),
        (4, "a", 5, 1.0),
        (5, "empty", None, 1.0),
        (6, "unlisted", 50, 1.0),
    ]
    results = run_mix_sources(
        spark, rows, {"a": 1.0, "empty": 1.0, "absent": 5.0}, budget=0.7
    )
    expected = [(1, 1), (2, 1), (3, 1), (None, 2), (4, 2), (4, 2), (5, 0), (6, 0)]
    assert Counter((row.doc_id, row.copies) for row in results) == Counter(expected)
    assert run_mix_sources(spark, [], {}) == []


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￮", "a", "Z", "", "a"]
    weights = dict(
        assign_weights_round_robin(
            make_df(spark, zip(sources), "source string")
        ).collect()
    )
    assert weights == {"": 3, "Z": 1, "a": 2, "￮": 3, "😀": 1, None: 2}


def test_job_meets_reference_sql_targets_without_python_udfs(spark, medium_dir):
    mixed_df = source_mix(spark, medium_dir)
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_matches_sql(
        mixed_df.select(mixed_df.columns[:4]), SOURCE_TARGETS_SQL, medium_dir
    )
    assert_near_targets(mixed_df.collect())
