"""Streams end with the batch answer, whatever the batches, arrival order, stops and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    assert_matches_sql,
    csv_line,
    make_encounter,
    values,
    write_table,
)
from tests.worked_tables import HEADER, LATE_EVENING_TIMESTAMP
from wardlight.schema import EXTRACT_LINE_SCHEMA
from wardlight.sources.folder import Folder
from wardlight.streaming import final_tables_sql as final
from wardlight.streaming import monitors
from wardlight.streaming.deliveries import merge_extract_deliveries
from wardlight.streaming.discharges import stream_score_discharges
from wardlight.streaming.sinks import KeyedTable

STREAMS = {
    merge_extract_deliveries: ("extract_lines", final.CURRENT_ENCOUNTERS),
    stream_score_discharges: ("holdout_encounters", final.DISCHARGE_SCORES),
    monitors.stream_quality_counters: ("encounters", final.QUALITY_COUNTERS),
    monitors.stream_category_support: ("holdout_encounters", final.CATEGORY_COUNTS),
    monitors.stream_daily_pilot_metrics: ("predictions", final.DAILY_METRICS),
}


def remove_last_commits(output: Path) -> None:
    """Leave each checkpoint as if its query had stopped just before committing its last batch."""
    for commits in output.glob("checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for path in [commits / str(last), *commits.glob(f".{last}.crc")]:
            path.unlink()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_resumed_stream_neither_loses_nor_doubles_a_row(
    spark, awkward_dir, tmp_path, job
):
    name, statement = STREAMS[job]
    data = tmp_path / "data"
    output = tmp_path / "output"
    shutil.copytree(awkward_dir, data, ignore=shutil.ignore_patterns(f"{name}.parquet"))
    inbox = data / f"{name}.parquet"
    inbox.mkdir()
    rows = pq.read_table(f"{awkward_dir}/{name}.parquet")

    def arrive(part: int) -> None:
        pq.write_table(
            rows.filter(np.arange(len(rows)) % 3 == part), inbox / f"{part}.parquet"
        )

    arrive(1)
    job(spark, str(data), str(output))
    remove_last_commits(output)
    arrive(0)
    arrive(2)
    resumed = job(spark, str(data), str(output), files_per_batch=1)
    assert_matches_sql(resumed, statement, awkward_dir)
    assert_matches_sql(job(spark, str(data), str(output)), statement, awkward_dir)


def test_arrivals_without_a_valid_outcome_are_quarantined(spark, awkward_dir, folder):
    counters = monitors.stream_quality_counters(spark, awkward_dir, folder.root)
    counted = dict(counters.select("outcome", "n").collect())
    quarantined = dict(
        folder.read("quarantined_outcomes").groupBy("reason").count().collect()
    )
    assert quarantined == {
        f"{kind}_outcome": counted[kind] for kind in ("missing", "invalid")
    }


def write_delivery_file(data_dir: Path, file_id: int, lines: dict[int, str]) -> None:
    """Add some lines of a delivery, by their numbers, as one more file of the stream."""
    rows = [
        {
            "file_id": file_id,
            "line_no": no,
            "exported_at": LATE_EVENING_TIMESTAMP,
            "line_text": text,
        }
        for no, text in lines.items()
    ]
    name = f"extract_lines.parquet/{file_id}-{min(lines)}.parquet"
    write_table(data_dir / name, rows, EXTRACT_LINE_SCHEMA)


def test_a_delivery_counts_in_full_when_its_header_comes_last(spark, tmp_path, folder):
    parts = [
        {2: csv_line(make_encounter(1)), 3: "cut off"},
        {4: csv_line(make_encounter(2))},
        {1: HEADER},
    ]
    for lines, expected in zip(parts, [[], [], [1, 2]]):
        write_delivery_file(tmp_path, 1, lines)
        merged = merge_extract_deliveries(spark, str(tmp_path), folder.root)
        assert sorted(values(merged, "encounter_id")) == expected
    assert values(folder.read("quarantined_lines"), "line_text") == ["cut off"]


def test_a_correction_is_appended_and_leaves_the_stored_stays_untouched(
    spark, tmp_path, folder
):
    write_delivery_file(
        tmp_path,
        1,
        dict(enumerate([HEADER, *(csv_line(make_encounter(i)) for i in range(50))], 1)),
    )
    merge_extract_deliveries(spark, str(tmp_path), folder.root, compact=True)
    stored = {
        path: path.stat().st_mtime_ns for path in Path(folder.root).rglob("*.parquet")
    }
    write_delivery_file(
        tmp_path, 2, {1: HEADER, 2: csv_line(make_encounter(7, readmitted="<30"))}
    )
    merged = merge_extract_deliveries(spark, str(tmp_path), folder.root)
    outcomes = dict(merged.select("encounter_id", "readmitted").collect())
    assert outcomes == dict.fromkeys(range(50), "NO") | {7: "<30"}
    assert folder.read("changes/batch_id=1").count() == 1
    assert stored == {path: path.stat().st_mtime_ns for path in stored}


@pytest.fixture
def sums(folder):
    schema = StructType.fromDDL("id long, n long")
    return KeyedTable(folder, "sums", schema, ["id"])


def merge_batch(table: KeyedTable, batch_id: int, start: int, end: int) -> None:
    def summed(stored, arrived):
        return stored.union(arrived).groupBy("id").agg(F.sum("n").alias("n"))

    ones = table.folder.spark.range(start, end).withColumn("n", F.lit(1).cast("long"))
    table.merge(ones, batch_id, summed)


def test_a_batch_that_fails_halfway_or_is_replayed_counts_once(sums, monkeypatch):
    def stop(*_) -> None:
        raise InterruptedError

    merge_batch(sums, 0, 0, 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", stop)
        merge_batch(sums, 1, 0, 2)
    merge_batch(sums, 1, 0, 2)
    merge_batch(sums, 1, 0, 2)
    assert dict(sums.read().collect()) == {0: 2, 1: 2, 2: 1}
