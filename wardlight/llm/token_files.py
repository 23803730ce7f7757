"""Read and write a tokenized corpus as binary shards that a trainer can load without Spark.

Each shard is one ``simple8b`` stream containing, in order: the token ids, the document lengths, the
delta-encoded document ids, the document count and the count of documents with a non-null id.

Each task attempt writes to a unique file name. A shard is only visible once it is listed in the
``manifest`` table, which Spark commits, so orphaned files from a lost executor are never read.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.ragged import Ragged, lengths_to_offsets, iter_chunk_slices
from wardlight.llm.simple8b import StreamReader, StreamWriter
from wardlight.llm.texts import iter_text_chunks, valid_utf8_text
from wardlight.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZE_CHUNK_BYTES,
    Encoder,
    library_encoder,
    read_tokenizer,
    broadcast_encoder,
    append_end_id,
)
from wardlight.session import get_shuffle_partitions
from wardlight.sources.folder import Folder

MANIFEST = "manifest"

_DECODE_BATCH_IDS = 1 << 18


def write_token_files(
    documents: DataFrame, folder: Folder, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    A null or empty text is written as just ``end_id``. No rows are dropped: null ids sort first,
    and rows with the same id are ordered by text. Other columns are ignored, and empty input gives
    an empty manifest. The folder must be accessible through PyArrow on every executor.
    """
    encode = broadcast_encoder(
        documents.sparkSession, read_tokenizer(tokenizer), library_encoder
    )
    root_uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            shard_id = TaskContext.get().partitionId()
            file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.s8b"
            fs, path = _locate(root_uri, file_name)
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(path) as file:
                stats = _write_shard(
                    file, chain([first_batch], batches), encode, end_id
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **stats}]
            )

    manifest_df = (
        documents.select(F.col("doc_id").cast("long"), valid_utf8_text())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "shard long, file string, n_documents long, n_ids long"
        )
    )
    return folder.write(MANIFEST, manifest_df)


def read_token_files(folder: Folder) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start`` and binary ``ids``."""
    root_uri = folder.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _locate(root_uri, shard["file"])
            with fs.open_input_file(path) as file:
                yield from read_shard(file, shard["start"])

    cumulative_tokens = F.sum("n_ids").over(Window.orderBy("shard"))
    return (
        folder.read(MANIFEST)
        .withColumn("start", cumulative_tokens - F.col("n_ids"))
        .repartitionById(
            get_shuffle_partitions(folder.spark), F.col("shard").cast("int")
        )
        .mapInArrow(read_partition, "doc_id long, start long, ids binary")
    )


def read_shard(file: BinaryIO, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents in batches. ``start`` is the token count of all earlier shards."""
    stream = StreamReader(file)
    n_documents, n_non_null_ids = stream.read(stream.size - 2, stream.size).tolist()
    index = stream.read(
        stream.size - 2 - n_non_null_ids - n_documents, stream.size - 2
    ).view(np.int64)
    lengths = index[:n_documents]
    non_null_ids = pa.array(np.cumsum(index[n_documents:]))
    doc_ids = pa.concat_arrays(
        [pa.nulls(n_documents - n_non_null_ids, pa.int64()), non_null_ids]
    )
    offsets = lengths_to_offsets(lengths)
    for rows in iter_chunk_slices(offsets, _DECODE_BATCH_IDS):
        token_ids = stream.read(offsets[rows.start], offsets[rows.stop]).astype(
            TOKEN_ID_DTYPE
        )
        doc_tokens = (
            Ragged.of_lengths(token_ids, lengths[rows]).to_binary().cast(pa.binary())
        )
        yield pa.record_batch(
            {"doc_id": doc_ids[rows], "start": start + offsets[rows], "ids": doc_tokens}
        )


def _write_shard(
    file: BinaryIO, batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> dict[str, int]:
    stream = StreamWriter(file)
    lengths = []
    doc_ids = []
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        for _, texts in iter_text_chunks(batch["text"], TOKENIZE_CHUNK_BYTES):
            token_ids = append_end_id(encode(texts), end_id)
            stream.append(token_ids.values)
            lengths.append(token_ids.lengths)
    stats = {"n_documents": sum(map(len, lengths)), "n_ids": stream.size}
    doc_id_deltas = np.diff(np.concatenate(doc_ids), prepend=0)
    stream.append(
        np.concatenate(
            [*lengths, doc_id_deltas, [stats["n_documents"], len(doc_id_deltas)]]
        )
    )
    stream.finish()
    return stats


def _locate(root_uri: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{root_uri}/{quote(file_name)}")
