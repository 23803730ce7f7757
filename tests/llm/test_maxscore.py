"""Tests that MaxScore top-k search matches brute-force scoring."""

import math
import random

import numpy as np
import pytest

from tests.helpers import assert_matches_sql
from tests.llm.corpus import make_df, with_conflicting_columns
from wardlight.llm.jobs import best_matches
from wardlight.llm.jobs_sql import TOP_INNER_PRODUCTS_SQL
from wardlight.llm.maxscore import InvertedIndex, quantize, top_k_search
from wardlight.llm.ragged import Ragged


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id not in (None, query_id)
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def vectors(spark, rows):
    records = [(vec_id, list(vector), list(vector.values())) for vec_id, vector in rows]
    schema_ddl = "vec_id long, terms array<long>, weights array<long>"
    return with_conflicting_columns(make_df(spark, records, schema_ddl))


@pytest.mark.parametrize("weights", [range(-2, 3), range(-900, 900), range(1, 50)])
def test_sharded_search_matches_brute_force_with_ties_and_duplicates(spark, weights):
    rng = random.Random(0)
    rows = [
        (
            i,
            {
                term: rng.choice(weights)
                for term in rng.sample(range(25), rng.randint(0, 9))
            },
        )
        for i in range(400)
    ]
    queries = [*rows[::10], (0, {3: -1}), (1000, {99: 5})]
    duplicate_vectors = [(i, rows[10][1]) for i in range(500, 600)]
    candidates = [*rows, *rows[:20], (None, {1: 10**6}), *duplicate_vectors]
    input_dfs = vectors(spark, queries * 2), vectors(spark, candidates)
    actual = top_k_search(
        *input_dfs, k=5, shard_postings=700, block_queries=16
    ).collect()
    assert sorted(actual) == brute_force_top_k(queries, candidates, 5)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, {0: 1}), (2, {0: -3}), (3, {})]
    vectors_df = vectors(spark, rows)
    empty_df = vectors(spark, [])
    assert sorted(top_k_search(vectors_df, vectors_df).collect()) == brute_force_top_k(
        rows, rows, 10
    )
    assert (
        top_k_search(vectors_df, empty_df).collect()
        == top_k_search(empty_df, vectors_df).collect()
        == []
    )


def test_pruning_limits_probes_of_non_essential_posting_list(monkeypatch):
    lengths = np.where(np.arange(1000) < 8, 2, 1)
    terms = Ragged.of_lengths(np.concatenate([np.arange(n) for n in lengths]), lengths)
    index = InvertedIndex(np.arange(1000), terms, terms.holding(1 + 99 * terms.values))
    original_probe, probed_rows = index._probe, []
    monkeypatch.setattr(
        index,
        "_probe",
        lambda list_idx, rows: probed_rows.extend(rows)
        or original_probe(list_idx, rows),
    )
    top_ids, scores = index.search(np.array([0, 1]), np.array([1, 1]), 3, skip_id=1)
    assert (top_ids.tolist(), scores.tolist()) == ([0, 2, 3], [101] * 3)
    assert 0 < len(probed_rows) <= 10
    with pytest.raises(OverflowError):
        index.search(np.array([1]), np.array([2**60]), 3, skip_id=1)


def test_quantize_drops_invalid_embeddings(spark):
    embeddings = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [-0.0001, 0.5, 0.9999],
    ]
    actual = quantize(
        make_df(spark, enumerate(embeddings), "vec_id long, embedding array<float>")
    ).collect()
    assert sorted(actual) == [(4, [], []), (5, [0, 1, 2], [-1, 512, 1023])]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        best_matches(spark, medium_dir), TOP_INNER_PRODUCTS_SQL, medium_dir
    )
