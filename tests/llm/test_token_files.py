"""Round-trip tests for Simple-8b streams and token shards."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from wardlight.llm import simple8b
from wardlight.llm.jobs import token_shards
from wardlight.llm.token_files import read_shard, read_token_files, write_token_files
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table


def test_encode_packs_maximum_values_per_word():
    numbers = [0] * 240 + [1] * 60 + [1, 2, 3, 2**15 - 1, 2**15, 5]
    words, _ = simple8b.encode(np.array(numbers, np.uint64))
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | 1 | 2 << 15 | 3 << 30 | (2**15 - 1) << 45,
        14 << 60 | 2**15 | 5 << 30,
    ]


@pytest.mark.parametrize("seed", range(5))
def test_stream_round_trips_arbitrary_ranges(seed):
    rng = np.random.default_rng(seed)
    file = io.BytesIO()
    runs = [
        rng.integers(0, 2**bits, rng.integers(500), np.uint64) for bits in range(65)
    ]
    runs.append(np.array([simple8b.ESCAPE - 1, simple8b.ESCAPE, 2**64 - 1], np.uint64))
    numbers = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    writer = simple8b.StreamWriter(file)
    for chunk in np.split(numbers, [0, 1, 1025, 5000]):
        writer.append(chunk)
    writer.finish()
    reader = simple8b.StreamReader(file)
    size = len(numbers)
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(size, size=(30, 2))),
    ]:
        assert reader.read(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        simple8b.StreamReader(io.BytesIO(file.getvalue()[:-8]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, ids_of, like_a_cluster
):
    folder = Folder(spark, str(tmp_path / "tokens 100%"))
    assert (
        write_token_files(
            make_documents_df(spark, make_edge_case_rows()), folder, end_id=7
        ).count()
        > 1
    )
    Path(folder.path("shard-000001-of-a-lost-task.s8b")).write_bytes(b"cut off")
    rows = sorted(read_token_files(folder).collect(), key=lambda row: row.start)
    sorted_input = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert actual == [(doc_id, ids_of(text) + [7]) for doc_id, text in sorted_input]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]


def test_empty_table_produces_no_shards(spark, folder):
    assert (
        write_token_files(make_documents_df(spark, []), folder, end_id=2).collect()
        == []
    )
    assert read_token_files(folder).collect() == []


def test_job_writes_shards_readable_without_spark(spark, medium_dir, tmp_path, ids_of):
    expected, start = [], 0
    for row in read_table(spark, medium_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(ids_of(row.text) + [2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_shards(spark, medium_dir, str(tmp_path)).collect()) == expected
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("*.s8b"))]
    batches = [batch for shard in shards for batch in read_shard(io.BytesIO(shard))]
    assert [i for batch in batches for i in batch["doc_id"].to_pylist()] == [
        e[0] for e in expected
    ]
    assert sum(map(len, shards)) < 2 * start
