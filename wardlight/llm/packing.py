"""Pack documents into training sequences with little splitting and padding.

The packing depends only on piece lengths. The plan for the whole corpus is therefore computed from
a length histogram, whose size is bounded by the sequence capacity. Each piece is then assigned a
position based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.randomness import random_fraction
from wardlight.llm.ragged import Ragged, concat_ranges
from wardlight.llm.shuffles import checkpoint_and_release
from wardlight.llm.texts import iter_text_chunks, valid_utf8_text
from wardlight.llm.tokenizing import (
    TOKENIZE_CHUNK_BYTES,
    library_encoder,
    read_tokenizer,
    broadcast_encoder,
    append_end_id,
)
from wardlight.session import checkpoint, collect_bounded, get_shuffle_partitions
from wardlight.sources.tables import create_small_dataframe

DEFAULT_SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``split_documents`` and assign them to sequences with ``place_pieces``."""
    pieces = split_documents(documents, tokenizer, capacity, end_id)
    return place_pieces(checkpoint_and_release(pieces), capacity)


def split_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields one
    single-token piece. Only documents longer than ``capacity`` are split; the first piece may be
    shorter and the rest are full length. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    encode = broadcast_encoder(
        documents.sparkSession, read_tokenizer(tokenizer), library_encoder
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], TOKENIZE_CHUNK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    append_end_id(encode(texts), end_id),
                    capacity,
                )

    texts = documents.select(F.col("doc_id").cast("long"), valid_utf8_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // capacity)
    doc_index = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        token_ids.lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": Ragged.of_lengths(token_ids.values, end - start)
            .to_binary()
            .cast(pa.binary()),
        }
    )


def place_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in a
    deterministic pseudorandom order, so the result does not depend on partitioning; duplicate rows
    each get their own position. Existing columns with the two output names are overwritten.
    ``pieces`` is read twice.
    """
    spark = pieces.sparkSession
    random_key = random_fraction("packing", 0, "doc_id", "piece")
    # Slice the random order to avoid skew: a common length, such as the capacity, spans all tasks.
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        random_key.alias("draw"),
        F.floor(random_key * 2 * get_shuffle_partitions(spark)).alias("slice"),
    )
    slice_counts = checkpoint(keyed_pieces.groupBy("length", "slice").count())
    histogram = collect_bounded(
        slice_counts.groupBy("length").sum("count"), capacity, "piece lengths"
    )
    plan = create_small_dataframe(
        spark,
        (placement._asdict() for placement in plan_packing(dict(histogram), capacity)),
        ", ".join(f"{name} long" for name in Placement._fields),
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = slice_counts.select(
        "length", "slice", (running_count - F.col("count")).alias("before")
    )
    slice_window = Window.partitionBy("length", "slice").orderBy("draw")
    ranked = keyed_pieces.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("before") + F.row_number().over(slice_window) - 1
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("count")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            offset.alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with binary ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of the capacity, so those are paired
    first: the longest remaining piece with the longest one that still fits. The rest are packed
    best-fit decreasing, each into the smallest gap that can hold it.

    Sequences with identical layouts are processed as one run. Each length adds at most two runs,
    and filling a run at least halves its gap, so a plan has O(capacity * log(capacity)) rows
    regardless of corpus size.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie from 1 to {capacity}.")
    packer = _Packer(histogram, capacity)
    packer.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def match(self, sorted_lengths: list[int]) -> None:
        """Allocate sequences for all pieces of these lengths, pairing pieces wherever two fit."""
        while sorted_lengths:
            longest = sorted_lengths[-1]
            n_candidates = len(sorted_lengths) - (self._left[longest] == 1)
            n_fitting = bisect_left(
                sorted_lengths, self._capacity - longest + 1, hi=n_candidates
            )
            lengths = (
                [longest, sorted_lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            run = self._open(min(self._left[n] // lengths.count(n) for n in lengths))
            for length in lengths:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    sorted_lengths.remove(length)
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of this length using best fit.

        The smallest sufficient gap remains the best fit until it cannot hold another piece.
        """
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            run = self._runs.pop(best_index) if best_index < len(self._runs) else None
            per_sequence = min(
                (run.gap if run else self._capacity) // length, remaining
            )
            run = run or self._open(remaining // per_sequence)
            size = min(run.size, remaining // per_sequence)
            if size < run.size:
                insort(
                    self._runs, _SequenceRun(run.gap, run.first + size, run.size - size)
                )
            insort(
                self._runs, self._fill(run._replace(size=size), length, per_sequence)
            )

    def _open(self, size: int) -> _SequenceRun:
        self._n_sequences += size
        return _SequenceRun(self._capacity, self._n_sequences - size, size)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length, rank, run.size * per_sequence, run.first, per_sequence, offset
            )
        )
        self._left[length] -= run.size * per_sequence
        return run._replace(gap=run.gap - per_sequence * length)
