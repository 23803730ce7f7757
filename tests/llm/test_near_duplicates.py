"""Tests that MinHash signatures are unbiased and clusters match a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    to_ragged_texts,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    make_df,
    extract_words,
)
from wardlight.llm.bag_minhash import build_shingle_bags, compute_minhash_signatures
from wardlight.llm.components import connected_components
from wardlight.llm.jobs import near_duplicates
from wardlight.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from wardlight.llm.ragged import Ragged
from wardlight.sources.tables import read_table


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_duplicate_clusters(rows) -> dict:
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    def is_near_duplicate(a, b):
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        return overlap and Fraction(
            overlap, a.total() + b.total() - overlap
        ) >= Fraction(4, 5)

    bags = [
        (doc_id, count_shingles(extract_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (i, j) for (i, a), (j, b) in combinations(bags, 2) if is_near_duplicate(a, b)
    ]
    return reference_connected_components(dict(bags), edges)


@pytest.mark.parametrize(
    "a, b", [([1, 1, 0], [0, 1, 1]), ([3], [7]), ([500, 6, 1], [300, 5, 40])]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(a, b):
    counts = np.tile(np.array([a, b]), (200, 1))
    shingles = np.random.default_rng(0).integers(0, 2**64, (200, len(a)), np.uint64)
    bags = Ragged.of_lengths(
        shingles.repeat(2, axis=0)[counts > 0], (counts > 0).sum(axis=1)
    )
    signatures = compute_minhash_signatures(bags, counts[counts > 0], 160)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 160, rel=0.3
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a b", make_random_text(1, 900), "la " * 300, None]
    batch_signatures = compute_minhash_signatures(
        *build_shingle_bags(to_ragged_texts(texts), 5), 160
    )
    for text, expected in zip(texts, batch_signatures):
        assert (
            compute_minhash_signatures(
                *build_shingle_bags(to_ragged_texts([text]), 5), 160
            )
            == expected
        ).all()


def test_connected_components_handles_chain_star_and_isolated_pairs(spark):
    chain = random.Random(0).sample(range(100), 60)
    star = [(i, 300) for i in range(200, 400)]
    edges = [*zip(chain, chain[1:]), *star, (7, 7), (501, 500), (500, 501)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_texts=2)]
)
def test_clusters_match_brute_force(spark, likeness):
    rng = random.Random(1)
    boilerplate = make_random_text(1, 80)
    edit_chain = [make_random_text(2, 150)]
    for seed in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    variants = [
        replace_random_words(make_random_text(3, 150), seed, seed % 6)
        for seed in range(60)
    ]
    with_boilerplate = [
        f"{boilerplate} {make_random_text(100 + seed, 4 + seed)}" for seed in range(40)
    ]
    repetitive = ["la " * n for n in (20, 84, 104, 200)]
    near_threshold = [
        make_random_text(4, 104),
        make_random_text(4, 84),
        make_random_text(5, 104),
        make_random_text(5, 83),
    ]
    texts = (
        edit_chain
        + variants
        + with_boilerplate
        + repetitive
        + near_threshold
        + [make_random_text(6, 50)] * 30
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = cluster_near_duplicates(make_documents_df(spark, rows), likeness).collect()
    assert sorted(actual) == sorted(brute_force_duplicate_clusters(rows).items())


def test_finds_duplicates_across_blocks_of_single_bucket(spark):
    # The single MinHash value almost always comes from the common prefix, so texts share a bucket.
    common_prefix = "la " * 700
    texts = [
        common_prefix + make_random_text(seed // 2, 100 + seed % 2)
        for seed in range(40)
    ]
    config = SimilarityConfig(bands=1, band_size=1, block_texts=3)
    minhashes = compute_minhash_signatures(
        *build_shingle_bags(to_ragged_texts(texts), 5), 1
    )[:, 0]
    assert Counter(minhashes).most_common(1)[0][1] > 20
    assert (minhashes[::2] == minhashes[1::2]).all()
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), config
    ).collect()
    assert sorted(actual) == [(i, i - i % 2) for i in range(40)]


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = remove_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [
        None,
        *set(brute_force_duplicate_clusters(make_edge_case_rows()).values()),
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (i, root, i == root) for i, root in brute_force_duplicate_clusters(rows).items()
    ]
    assert sorted(near_duplicates(spark, small_dir).collect()) == sorted(expected)
