"""Partition all byte windows of a corpus into cells so that equal windows share a cell.

A window's cell is determined by its minimizer, the smallest hash of its short substrings. Adjacent
windows usually share a minimizer, so they are shuffled together as one text segment. This costs
about 3.5 bytes per 50-byte window instead of 50.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from wardlight.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    dictionary_encode,
    concat_ranges,
    run_offsets,
    mix64,
)
from wardlight.llm.suffix_sort import leading_bytes

MINIMIZER_BYTES = 12

PACKED_SEGMENTS_SCHEMA = "bucket long, n_stretches long, tags binary, data binary"

# Row indices into ``Stretches.tags``.
DOC_ID, VARIANT, START, CELL, SETTLED = range(5)


@dataclass(frozen=True)
class Stretches:
    """Text segments, each tagged with its document key, byte offset in that document and cell.

    A segment marked as a duplicate has no bytes; its original length is stored in ``SETTLED``.
    """

    data: Ragged
    tags: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Stretches"]) -> "Stretches":
        """Concatenate the segments of all parts."""
        return cls(
            Ragged.concat([p.data for p in parts]), np.hstack([p.tags for p in parts])
        )

    @property
    def nbytes(self) -> int:
        """Size of the segment data and tags, in bytes."""
        return self.data.values.nbytes + self.tags.nbytes

    def take(self, rows: np.ndarray) -> "Stretches":
        """Return the segments at the given indices."""
        return Stretches(self.data.take(rows), self.tags.take(rows, axis=1))

    def settle_copies(self) -> "Stretches":
        """Mark exact duplicates of a segment with a smaller document id and drop their bytes.

        Marked segments need no further comparison, so they are spread across the cells of the
        remaining segments.
        """
        codes, distinct = dictionary_encode(self.data.to_binary())
        min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.tags[DOC_ID])
        is_duplicate = self.tags[DOC_ID] > min_doc_ids[codes]
        remaining = self.take(np.flatnonzero(~is_duplicate))
        duplicate_tags = self.tags[:, is_duplicate]
        duplicate_tags[SETTLED] += self.data.lengths[is_duplicate]
        duplicate_tags[CELL] = np.resize(remaining.tags[CELL], duplicate_tags.shape[1])
        empty_data = Ragged.of_lengths(
            remaining.data.values[:0], np.zeros_like(duplicate_tags[CELL])
        )
        return Stretches.concat([remaining, Stretches(empty_data, duplicate_tags)])

    def by_bucket(self, cells_per_bucket: int) -> Iterator[tuple[int, "Stretches"]]:
        """Yield ``(bucket, segments)`` for each non-empty bucket of consecutive cells."""
        buckets = self.tags[CELL] // cells_per_bucket
        order = np.argsort(buckets, kind="stable")
        for rows in Ragged(order, run_offsets(buckets[order])):
            yield int(buckets[rows[0]]), self.take(rows)

    def to_parcels(self, cells_per_bucket: int) -> Iterator[dict]:
        """Serialize each bucket to one compressed row matching ``PACKED_SEGMENTS_SCHEMA``."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for bucket, segments in self.by_bucket(cells_per_bucket):
            metadata = np.vstack([segments.tags, segments.data.lengths]).astype("<i8")
            metadata[DOC_ID] = np.diff(metadata[DOC_ID], prepend=0)
            # Group bytes by significance (byte shuffle); most of the resulting planes are zero.
            byte_planes = (
                metadata.view(np.uint8).reshape(len(metadata), -1, 8).transpose(0, 2, 1)
            )
            yield {
                "bucket": bucket,
                "n_stretches": len(segments.data),
                "tags": compress(byte_planes.tobytes()),
                "data": compress(segments.data.values),
            }

    @classmethod
    def of_parcel(cls, packed_row: dict) -> "Stretches":
        """Deserialize the segments in a row produced by ``to_parcels``."""
        data = np.frombuffer(zstandard.decompress(packed_row["data"]), np.uint8)
        byte_planes = np.frombuffer(zstandard.decompress(packed_row["tags"]), np.uint8)
        byte_planes = byte_planes.reshape(-1, 8, packed_row["n_stretches"]).transpose(
            0, 2, 1
        )
        metadata = byte_planes.copy().view("<i8")[:, :, 0]
        metadata[DOC_ID] = np.cumsum(metadata[DOC_ID])
        return cls(Ragged.of_lengths(data, metadata[-1]), metadata[:-1])


def minimizer_runs(
    texts: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows sharing a minimizer. Return their starts, counts and minimizers."""
    ngram_size = min(MINIMIZER_BYTES, window)
    prefixes = leading_bytes(texts.values) >> (8 * max(8 - ngram_size, 0))
    min_hashes = mix64(
        prefixes + np.roll(prefixes, min(8 - ngram_size, 0)) * (GOLDEN_GAMMA - 1)
    )
    covered_bytes = ngram_size
    while covered_bytes < window:
        step = min(covered_bytes - ngram_size + 1, window - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step

    # A run also ends at the last window that fits entirely within its text.
    stops = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = np.unique(
        np.concatenate([run_offsets(min_hashes), texts.offsets, stops])
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    is_in_bounds = starts < stops[np.searchsorted(texts.offsets, starts, "right") - 1]
    return starts[is_in_bounds], counts[is_in_bounds], min_hashes[starts[is_in_bounds]]


def split_segments(
    texts: Ragged,
    keys: np.ndarray,
    window: int,
    n_cells: int,
    hot_minimizers: np.ndarray,
) -> Stretches:
    """Split texts into segments so that every window belongs to exactly one segment.

    ``keys`` holds each text's id and variant. To avoid skew, a window whose minimizer is in
    ``hot_minimizers`` becomes its own segment and is partitioned by a hash of all its bytes.
    """
    starts, counts, partition_keys = minimizer_runs(texts, window)
    is_hot = np.isin(partition_keys, hot_minimizers)
    hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
    starts = np.concatenate([starts[~is_hot], hot_starts])
    lengths = np.concatenate([counts[~is_hot], np.ones_like(hot_starts)]) + window - 1
    partition_keys = np.concatenate(
        [partition_keys[~is_hot], _window_hashes(texts.values, hot_starts, window)]
    )

    text_rows = np.searchsorted(texts.offsets, starts, "right") - 1
    cells = (mix64(partition_keys) % n_cells).view(np.int64)
    tags = np.vstack(
        [
            keys[:, text_rows],
            starts - texts.offsets[text_rows],
            cells,
            np.zeros_like(cells),
        ]
    )
    return Stretches(_copy_slices(texts.values, starts, lengths), tags)


def _window_hashes(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(window):
        hashes = (hashes ^ data[starts + offset]) * GOLDEN_GAMMA
    return hashes


def _copy_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, batch_size: int = 1024
) -> Ragged:
    """Copy overlapping slices in batches, since the index array is eight times the data size."""
    parts = [
        data[concat_ranges(starts[i : i + batch_size], lengths[i : i + batch_size])]
        for i in range(0, len(starts), batch_size)
    ]
    return Ragged.of_lengths(np.concatenate([data[:0], *parts]), lengths)
