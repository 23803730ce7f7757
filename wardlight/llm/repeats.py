"""Exact substring deduplication across documents, using a depth-limited suffix sort.

All suffixes in the corpus are radix sorted, most significant digit first, up to the window length.
The leading digits come from the suffix's cell (see ``stretches``), and each shuffle is one radix
pass over one of them. The remaining digits are the suffix's bytes, which are sorted within each
cell. Suffixes in the same group are byte-for-byte equal, so hash collisions cannot cause a match.

Before each pass, identical segments are deduplicated map-side and only the earliest copy's bytes
are shuffled. Even a passage shared by a third of all documents therefore reaches its cell only once
per task buffer.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.randomness import random_fraction
from wardlight.llm.ragged import Ragged, merge_spans, concat_ranges
from wardlight.llm.shuffles import checkpoint_and_release
from wardlight.llm.stretches import (
    DOC_ID,
    PACKED_SEGMENTS_SCHEMA,
    SETTLED,
    START,
    VARIANT,
    Stretches,
    split_segments,
    minimizer_runs,
)
from wardlight.llm.suffix_sort import sort_suffixes
from wardlight.llm.texts import (
    is_utf8_continuation,
    release_memory,
    iter_text_chunks,
    unique_column_name,
    with_struct_fields,
)
from wardlight.session import get_shuffle_partitions

WINDOW_BYTES = 50

_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"

BatchIterator = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SortConfig:
    """Partitioning settings for the sort. They bound task memory and never affect the result."""

    windows_per_cell: int = 1 << 18
    cells_per_bucket: int = 32
    buckets_per_pass: int = 8192
    load_bytes: int = 8 << 20
    crowded_windows: int = 1 << 20
    max_crowded: int = 1 << 20


def find_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    whole_characters: bool = False,
    sizes: SortConfig = SortConfig(),
) -> DataFrame:
    """Add columns for each text's duplicate byte ranges (``spans``) and remaining bytes (``kept``).

    A byte is removed if it is part of a ``window``-byte substring that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross
    document boundaries. With ``whole_characters``, partially covered characters are retained so
    that ``kept`` is valid UTF-8.

    Null, empty and short texts are unchanged, long texts are searched in full, and empty input
    gives empty output. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Existing ``spans`` and ``kept`` columns are replaced, and
    all other columns are preserved. ``documents`` is scanned four times.
    """
    doc_id = F.col("doc_id").cast("long")
    text_bytes = F.col("text").cast("binary")
    n_bytes, max_rows_per_id = (
        documents.groupBy(doc_id)
        .agg(
            F.sum(F.octet_length(text_bytes)).alias("n_bytes"),
            F.count("doc_id").alias("n_rows"),
        )
        .agg(F.zeroifnull(F.sum("n_bytes")), F.zeroifnull(F.max("n_rows")))
        .first()
    )
    # Text hashes don't compress, so only add one to the key when ids are not unique.
    variant = F.xxhash64(text_bytes) if max_rows_per_id > 1 else F.lit(0).cast("long")
    join_key = F.struct(doc_id.alias("doc_id"), variant.alias("variant"))
    texts_df = documents.filter(doc_id.isNotNull()).select(
        join_key.alias("key"), text_bytes.alias("text")
    )
    spans_df = _find_repeated_spans(
        texts_df.select("key.*", "text"), n_bytes, window, sizes
    )

    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "found")
    doc_spans_df = (
        spans_df.select(F.struct("doc_id", "variant").alias(key_col), "span")
        .repartition(key_col)
        .groupBy(key_col)
        .agg(F.collect_list("span").alias(spans_col))
    )
    joined_df = documents.join(
        checkpoint_and_release(doc_spans_df), join_key == F.col(key_col), "left"
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts)
        return pa.concat_arrays(
            [
                _remove_spans(chunk, spans[rows], whole_characters)
                for rows, chunk in chunks
            ]
        )

    result = remove_spans_udf.asNondeterministic()(text_bytes, spans_col)
    return with_struct_fields(joined_df, result).drop(key_col, spans_col)


def deduplicate_passages(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated passages from ``text`` and drop documents that become blank as a result."""
    nested_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    is_unchanged = F.size("spans") == 0
    remaining_text = F.col("kept").cast("string")
    text = F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    pruned_df = nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    return (
        find_repeated_passages(pruned_df, window, whole_characters=True)
        .filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(
    texts_df: DataFrame, n_bytes: int, window: int, sizes: SortConfig
) -> DataFrame:
    """Return the byte spans to remove, packed as ``start << 32 | end``. Spans may overlap."""
    spark = texts_df.sparkSession
    n_cells = n_bytes // sizes.windows_per_cell + 1
    n_partitions = get_shuffle_partitions(spark)
    cells_per_bucket = min(sizes.cells_per_bucket, math.ceil(n_cells / n_partitions))
    n_buckets = math.ceil(n_cells / cells_per_bucket)
    n_passes = max(1, math.ceil(math.log(n_buckets, sizes.buckets_per_pass)))
    radix = math.ceil(n_buckets ** (1 / n_passes))
    bucket_widths = [
        cells_per_bucket * radix**passes_left
        for passes_left in reversed(range(n_passes))
    ]

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    hot_minimizers = spark.sparkContext.broadcast(
        _find_hot_minimizers(texts_df, window, sizes)
    )
    packed_df = texts_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
        lambda batches: _partition_segments(
            _split_into_segments(batches, window, n_cells, hot_minimizers),
            bucket_widths[0],
            sizes,
        ),
        PACKED_SEGMENTS_SCHEMA,
    )
    for coarse_width, fine_width in zip(bucket_widths, bucket_widths[1:]):
        salt = F.pmod(
            F.xxhash64("tags"), F.lit(math.ceil(n_partitions * coarse_width / n_cells))
        )
        packed_df = (
            packed_df.repartition(n_partitions, "bucket", salt)
            .sortWithinPartitions("bucket", "tags", "data")
            .mapInArrow(
                partial(_repartition_segments, fine_width, sizes),
                PACKED_SEGMENTS_SCHEMA,
            )
        )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        bucket = Stretches.concat(list(_deserialize_segments(batches)))
        release_memory()
        for _, cell in bucket.by_bucket(1):
            yield _sort_cell(cell.settle_copies(), window)

    return (
        packed_df.withColumn("bucket", F.col("bucket").cast("int"))
        .repartitionById(min(n_partitions, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(sort_bucket, "doc_id long, variant long, span long")
    )


def _find_hot_minimizers(
    texts_df: DataFrame, window: int, sizes: SortConfig
) -> np.ndarray:
    """Find minimizers frequent enough to skew a cell, such as a common phrase in varying contexts.

    Frequencies are estimated from a sample. Missing one affects performance, not correctness.
    """
    sample_fraction = min(1.0, 4096 / sizes.crowded_windows)

    def count_minimizer_windows(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                _, counts, minimizers = minimizer_runs(chunk, window)
                yield pa.record_batch(
                    {"minimizer": minimizers.view(np.int64), "n": counts}
                )

    hot_minimizers_df = (
        texts_df.filter(
            random_fraction("crowded", 0, "doc_id", "variant") < sample_fraction
        )
        .mapInArrow(count_minimizer_windows, "minimizer long, n long")
        .groupBy("minimizer")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > sample_fraction * sizes.crowded_windows)
        .orderBy(F.desc("n"), "minimizer")
        .limit(sizes.max_crowded)
    )
    return np.array(
        [row.minimizer for row in hot_minimizers_df.collect()], np.int64
    ).view(np.uint64)


def _split_into_segments(
    batches: BatchIterator, window: int, n_cells: int, hot_minimizers: Broadcast
) -> Iterator[Stretches]:
    for batch in batches:
        keys = np.vstack([batch["doc_id"], batch["variant"]])
        for rows, texts in iter_text_chunks(batch["text"]):
            yield split_segments(
                texts, keys[:, rows], window, n_cells, hot_minimizers.value
            )


def _deserialize_segments(batches: BatchIterator) -> Iterator[Stretches]:
    for batch in batches:
        for row in range(len(batch)):
            yield Stretches.of_parcel(batch.slice(row, 1).to_pylist()[0])


def _partition_segments(
    chunks: Iterable[Stretches], cells_per_bucket: int, sizes: SortConfig
) -> BatchIterator:
    """Buffer segments, then deduplicate each buffer and emit it as one packed row per bucket."""
    chunks = (chunk for chunk in chunks if len(chunk.data))
    for first_chunk in chunks:
        buffer = [first_chunk]
        n_bytes = first_chunk.nbytes
        while n_bytes < sizes.load_bytes and (chunk := next(chunks, None)):
            buffer.append(chunk)
            n_bytes += chunk.nbytes
        buffer = Stretches.concat(buffer)
        release_memory()
        buffer = buffer.settle_copies()
        yield pa.RecordBatch.from_pylist(list(buffer.to_parcels(cells_per_bucket)))


def _repartition_segments(
    cells_per_bucket: int, sizes: SortConfig, batches: BatchIterator
) -> BatchIterator:
    return _partition_segments(_deserialize_segments(batches), cells_per_bucket, sizes)


def _sort_cell(cell: Stretches, window: int) -> pa.RecordBatch:
    """Return the spans of a cell's known duplicates and of windows seen in an earlier document."""
    data, tags = cell.data, cell.tags
    window_counts = np.maximum(data.lengths - window + 1, 0)
    suffixes = concat_ranges(data.offsets[:-1], window_counts)
    groups = sort_suffixes(data.values, suffixes, window)
    groups = groups.take(np.flatnonzero(groups.lengths > 1))
    doc_ids = np.repeat(tags[DOC_ID], window_counts)[groups.values]
    min_doc_ids = np.minimum.reduceat(doc_ids, groups.offsets[:-1])
    duplicate_starts = suffixes[
        groups.values[doc_ids > np.repeat(min_doc_ids, groups.lengths)]
    ]

    # Shift each position by its segment index so that spans never merge across segments.
    segment_rows = np.searchsorted(data.offsets, duplicate_starts, "right") - 1
    merged_starts, merged_ends = merge_spans(
        duplicate_starts + segment_rows, duplicate_starts + segment_rows + window
    )
    shifted_offsets = data.offsets + np.arange(len(data) + 1)
    segment_rows = np.searchsorted(shifted_offsets, merged_starts, "right") - 1
    marked_rows = np.flatnonzero(tags[SETTLED])
    starts = np.concatenate(
        [
            tags[START, segment_rows] + merged_starts - shifted_offsets[segment_rows],
            tags[START, marked_rows],
        ]
    )
    ends = starts + np.concatenate(
        [merged_ends - merged_starts, tags[SETTLED, marked_rows]]
    )
    rows = np.concatenate([segment_rows, marked_rows])
    return pa.record_batch(
        {
            "doc_id": tags[DOC_ID, rows],
            "variant": tags[VARIANT, rows],
            "span": starts << 32 | ends,
        }
    )


def _remove_spans(
    texts: Ragged, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge each text's spans and return them along with the bytes they do not cover."""
    text_rows = (
        np.repeat(np.arange(len(texts)), span_lists.value_lengths().fill_null(0)) << 32
    )
    packed_spans = span_lists.flatten().to_numpy()
    low_mask = (1 << 32) - 1
    starts, ends = merge_spans(
        text_rows | packed_spans >> 32, text_rows | packed_spans & low_mask
    )
    text_rows = starts >> 32
    starts = starts & low_mask
    ends = ends & low_mask
    text_offsets = texts.offsets[text_rows]
    if whole_characters:
        is_continuation = np.append(is_utf8_continuation(texts.values), False)
        for _ in range(3):
            starts += is_continuation[text_offsets + starts] & (starts < ends)
            ends -= is_continuation[text_offsets + ends] & (starts < ends)

    boundaries = np.column_stack([text_offsets + starts, text_offsets + ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    spans = Ragged(ends - starts, np.searchsorted(text_rows, np.arange(len(texts) + 1)))
    remaining_bytes = texts.values[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    remaining_texts = Ragged.of_lengths(remaining_bytes, texts.lengths - spans.sums())
    merged_span_lists = spans.holding(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    ).to_lists()
    return pa.StructArray.from_arrays(
        [merged_span_lists, remaining_texts.to_binary().cast("binary")],
        ["spans", "kept"],
    )
