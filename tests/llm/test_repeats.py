"""Tests that suffix-sort deduplication removes the same bytes as a brute-force window scan."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    to_ragged_texts,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from wardlight.llm.jobs import repeated_passages
from wardlight.llm.repeats import (
    SortConfig,
    find_repeated_passages,
    deduplicate_passages,
)
from wardlight.llm.stretches import CELL, split_segments, minimizer_runs
from wardlight.llm.suffix_sort import sort_suffixes
from wardlight.sources.tables import read_table

# Small enough that a few kilobytes of input need three shuffles and produce hot minimizers.
TINY_SORT_CONFIG = SortConfig(
    200, cells_per_bucket=2, buckets_per_pass=5, load_bytes=4000, crowded_windows=300
)


def brute_force_remove_repeats(rows, window: int = 50) -> list[tuple]:
    texts = [(i, (text or "").encode()) for i, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + window]] < doc_id
            ):
                repeat_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_repeat in zip(data, repeat_mask) if not is_repeat),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window=50, **options):
    actual_rows = find_repeated_passages(
        make_documents_df(spark, rows), window, **options
    ).collect()
    results = [
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in actual_rows
    ]
    assert Counter(results) == Counter(brute_force_remove_repeats(rows, window))
    assert all(row.key == row.found == "own" for row in actual_rows)


@pytest.mark.parametrize("depth", [1, 7, 12, 50])
def test_suffixes_are_sorted_and_grouped_by_prefix(depth):
    data = (
        np.random.default_rng(0)
        .choice([0, 1, 255], 3000, p=[0.94, 0.03, 0.03])
        .astype(np.uint8)
    )
    starts = np.arange(len(data) - depth + 1)[::-1]
    groups = sort_suffixes(data, starts, depth)
    windows = [data[offset : offset + depth].tobytes() for offset in starts]
    assert [{windows[i] for i in group} for group in groups] == [
        {w} for w in sorted(set(windows))
    ]
    assert sorted(groups.values) == list(range(len(starts)))


@pytest.mark.parametrize(
    "window, sizes",
    [
        (50, SortConfig()),
        (50, TINY_SORT_CONFIG),
        (5, TINY_SORT_CONFIG),
        (13, TINY_SORT_CONFIG),
    ],
)
def test_texts_with_shared_fragments_match_brute_force(
    spark, like_a_cluster, window, sizes
):
    rng = random.Random(window)
    fragments = [make_random_text(seed, rng.randint(1, 14)) for seed in range(40)] + [
        "ab" * 40,
        " " * 70,
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for i in range(80)
    ]
    phrase = "a phrase that many of them have"
    rows += [
        (i, make_random_text(i, 8) + phrase + make_random_text(-i, 8))
        for i in range(80, 120)
    ]
    assert_matches_brute_force(spark, rows, window, sizes=sizes)


def test_window_is_fifty_bytes_and_does_not_span_documents(spark):
    text = make_random_text(1, 60).replace("é", "e")
    rows = enumerate(
        [text[:100], text[100:200] * 2, text[:49], text[50:100], text[75:125]], 1
    )
    spans = dict(
        find_repeated_passages(make_documents_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 50)], 5: []}


def test_edge_case_rows_and_empty_table_match_brute_force(spark):
    repeated_rows = [
        (30, make_random_text(1, 90_000)),
        (21, make_random_text(5, 20)),
        (31, make_random_text(4, 25)),
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + repeated_rows)
    assert_matches_brute_force(spark, [(1, None), (2, "")])
    assert_matches_brute_force(spark, [])


def test_deduplication_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = make_random_text(1, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èz"),
        (3, f"{passage}\n"),
        (4, None),
        (5, " "),
    ]
    df = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_passages(df)
    assert deduplicated_df.dtypes == df.dtypes
    texts = dict(deduplicated_df.select("doc_id", "text").collect())
    assert texts == {1: rows[0][1], 2: "a©èz", 4: None, 5: " "}


def test_duplicates_and_common_phrases_do_not_skew_cells():
    duplicates = [make_random_text(0, 12)] * 1000
    common_phrase = "the very same words in all of them"
    phrase_texts = [
        f"{make_random_text(i, 9)} {common_phrase} {make_random_text(-i, 9)}"
        for i in range(1, 1001)
    ]
    texts = to_ragged_texts(duplicates + phrase_texts)
    keys = np.vstack([np.arange(2000), np.zeros(2000, int)])
    minimizers, counts = np.unique(
        minimizer_runs(to_ragged_texts(phrase_texts), 50)[2], return_counts=True
    )
    segments = split_segments(
        texts, keys, 50, 100, minimizers[counts > 100]
    ).settle_copies()
    cell_sizes = np.bincount(segments.tags[CELL])
    assert cell_sizes.max() < 1.5 * cell_sizes.mean()


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            i,
            sizes[i],
            sum(b - a for a, b in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, spans, kept_bytes in brute_force_remove_repeats(texts.items())
    ]
    assert sorted(repeated_passages(spark, small_dir).collect()) == sorted(expected)
