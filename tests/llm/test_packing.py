"""Tests that histogram-based packing matches per-piece bin packing and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_df
from wardlight.llm.jobs import packed_pieces
from wardlight.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_packing,
)
from wardlight.sources.tables import read_table


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large:
        bins.append([large.pop()])
        if fitting := [n for n in large if n + bins[-1][0] <= capacity]:
            large.remove(fitting[-1])
            bins[-1].append(fitting[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def expected_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, bytes]]:
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [(piece, a, np.array(ids[a:b], "<u4").tobytes()) for piece, (a, b) in spans]


def count_contiguous_sequences(rows, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_matches_reference_bin_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 30, 64])
    lengths = rng.choices([rng.randint(1, capacity) for _ in range(seed + 1)], k=200)
    sequence_lengths = defaultdict(int)
    for placement in plan_packing(Counter(lengths), capacity):
        for i in range(placement.count):
            sequence_lengths[
                placement.first_sequence + i // placement.per_sequence
            ] += placement.length
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_bin_packing(lengths, capacity))
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 10_000


def test_edge_case_rows_are_packed_without_token_loss(spark, ids_of):
    packed_df = pack_documents(
        make_documents_df(spark, make_edge_case_rows()), capacity=64
    ).cache()
    rows = packed_df.collect()
    expected = [
        (i, *piece)
        for i, text in make_edge_case_rows()
        for piece in expected_pieces(ids_of(text) + [0], 64)
    ]
    assert Counter((r.doc_id, r.piece, r.start, r.ids) for r in rows) == Counter(
        expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_contiguous_sequences(rows, 64)
    assert all(sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in rows)
    packed_df.unpersist()


def test_empty_table_produces_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        place_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, medium_dir, ids_of
):
    rows = packed_pieces(spark, medium_dir).collect()
    expected = [
        (row.doc_id, piece, start, len(ids) // 4, zlib.crc32(ids))
        for row in read_table(spark, medium_dir, "documents").collect()
        for piece, start, ids in expected_pieces(ids_of(row.text) + [0], 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_contiguous_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
