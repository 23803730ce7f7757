"""Helpers for processing texts in NumPy as UTF-8 bytes, in size-bounded chunks of whole texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlight.llm.ragged import Ragged, dictionary_encode, iter_chunk_slices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

TextMetricsFn = Callable[[Ragged], dict[str, np.ndarray | pa.Array | list]]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes``, never splitting a text."""
    for rows in iter_chunk_slices(Ragged.of_binary(texts).offsets, chunk_bytes):
        yield rows, Ragged.of_binary(texts[rows])
    release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS; long-lived workers would otherwise hold it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def add_text_metrics(
    documents: DataFrame,
    make_metrics_fn: Callable[[], TextMetricsFn],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add columns computed from ``text``, the only column sent from the JVM to Python.

    ``make_metrics_fn`` is called once per non-empty task. It returns a function that maps a chunk
    of texts to one array per output column.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metrics_fn = None
        for batch in batches:
            metrics_fn = metrics_fn or make_metrics_fn()
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                metrics = metrics_fn(texts)
                arrays = [pa.array(metrics[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF into downstream filters.
    metrics_udf = F.arrow_udf(compute_metrics, schema).asNondeterministic()
    return with_struct_fields(documents, metrics_udf(valid_utf8_text()))


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    ascii_table = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ids, distinct = dictionary_encode(code_points)
    non_ascii_table = np.array(
        [classify(chr(code_point)) for code_point in distinct.to_pylist()], np.uint8
    )
    classes[non_ascii] = non_ascii_table[ids][
        np.cumsum(~is_utf8_continuation(data[non_ascii])) - 1
    ]
    return classes


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, pa.Array]:
    """Find maximal runs where ``mask`` is true. Return their starts per text, and their bytes."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    runs = Ragged.of_lengths(texts.values[mask], ends - starts)
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), runs.to_binary()


def split_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Split texts on ASCII whitespace. Return each text's word ids and the vocabulary."""
    starts, words = find_runs(texts, ~is_ascii_whitespace(texts.values))
    ids, vocabulary = dictionary_encode(words)
    return starts.holding(ids), Ragged.of_binary(vocabulary)
