"""Incrementally upsert extract deliveries into the current encounters table.

The table is merge-on-read: it consists of a snapshot and a change log, and reads select the latest
version of each encounter. A batch therefore writes only its own rows, regardless of how its
updates are distributed across the table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlight.operators.joins import lookup_join
from wardlight.schema import ENCOUNTER_SCHEMA, EXTRACT_LINE_SCHEMA
from wardlight.session import checkpoint, run_concurrently, union_all
from wardlight.sources import extracts
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table_stream
from wardlight.streaming.sinks import BatchLog, finish, start

CURRENT_ENCOUNTERS_SCHEMA = StructType(
    [
        *ENCOUNTER_SCHEMA,
        *(EXTRACT_LINE_SCHEMA[name] for name in extracts.ORIGIN_COLUMNS),
    ]
)
PENDING_LINES_SCHEMA = StructType(
    [*EXTRACT_LINE_SCHEMA, StructField("status", StringType())]
)

SNAPSHOT_METADATA_FILE = "snapshot.json"


def merge_extract_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert incoming deliveries, including corrections and late files, into current encounters.

    The latest version of an encounter is kept regardless of arrival order. A delivery may span
    batches in any order: lines that arrive before their header are buffered in ``held_lines``.
    Invalid files and lines are written to ``quarantined_*`` with a rejection reason. With
    ``compact``, the ``changes`` log is then compacted into a new snapshot, after which the
    compacted changes and older snapshots can be deleted.
    """
    folder = Folder.for_job(spark, "deliveries", output)
    stream_df = read_table_stream(
        spark, data_dir, "extract_lines", EXTRACT_LINE_SCHEMA, files_per_batch
    )
    finish(
        start(
            stream_df.writeStream.foreachBatch(partial(_merge_batch, folder)),
            folder,
            "current",
        )
    )
    if compact:
        _compact_change_log(folder)
    return read_current_encounters(folder)


def read_current_encounters(folder: Folder) -> DataFrame:
    """Return the latest version of each encounter merged into the output folder."""
    snapshot_batch_id = _get_last_compacted_batch_id(folder)
    changes_df = (
        _get_change_log(folder)
        .read()
        .filter(F.col("batch_id") > snapshot_batch_id)
        .drop("batch_id")
    )
    snapshot_df = folder.read_or_empty(
        f"snapshot_{snapshot_batch_id}", CURRENT_ENCOUNTERS_SCHEMA
    )
    return (
        snapshot_df
        if changes_df.isEmpty()
        else extracts.newest_versions(snapshot_df.unionByName(changes_df))
    )


def _get_change_log(folder: Folder) -> BatchLog:
    return BatchLog(folder, "changes", CURRENT_ENCOUNTERS_SCHEMA)


def _get_last_compacted_batch_id(folder: Folder) -> int:
    return (
        folder.read_json(SNAPSHOT_METADATA_FILE)["batch_id"]
        if folder.has(SNAPSHOT_METADATA_FILE)
        else -1
    )


def _compact_change_log(folder: Folder) -> None:
    changes_df = (
        _get_change_log(folder)
        .read()
        .filter(F.col("batch_id") > _get_last_compacted_batch_id(folder))
    )
    max_batch_id = changes_df.agg(F.max("batch_id")).first()[0]
    if max_batch_id is not None:
        folder.write(f"snapshot_{max_batch_id}", read_current_encounters(folder))
        folder.write_json(SNAPSHOT_METADATA_FILE, {"batch_id": max_batch_id})


def _merge_batch(folder: Folder, arrived: DataFrame, batch_id: int) -> None:
    lines_df = _resolve_pending_lines(folder, arrived, batch_id)
    parsed_df = extracts.parse_lines(lines_df)
    quarantine_tables = {
        f"quarantined_files/batch_id={batch_id}": extracts.rejected_files(lines_df),
        f"quarantined_lines/batch_id={batch_id}": extracts.rejected_lines(parsed_df),
    }
    append_changes = partial(
        _get_change_log(folder).append, extracts.accepted_rows(parsed_df), batch_id
    )
    run_concurrently(
        folder.spark, [append_changes, partial(folder.write_all, quarantine_tables)]
    )


def _resolve_pending_lines(
    folder: Folder, arrived: DataFrame, batch_id: int
) -> DataFrame:
    """Return new and pending lines whose header has arrived, with the headers; buffer the rest."""
    header_log = BatchLog(folder, "headers", EXTRACT_LINE_SCHEMA)
    pending_log = BatchLog(folder, "held_lines", PENDING_LINES_SCHEMA)
    is_header = F.col("line_no") == 1
    is_prior_batch = F.col("batch_id") < batch_id
    files_df = checkpoint(
        arrived.groupBy("file_id").agg(F.bool_or(is_header).alias("is_headed"))
    )
    new_headers_df, ready_dfs = header_log.append(
        arrived.filter(is_header), batch_id
    ), [arrived]

    headerless_files_df = files_df.filter(~F.col("is_headed")).select("file_id")
    if not headerless_files_df.isEmpty():
        prior_headers_df = checkpoint(
            header_log.read()
            .filter(is_prior_batch)
            .join(headerless_files_df, "file_id", "semi")
        )
        pending_files_df = headerless_files_df.join(prior_headers_df, "file_id", "anti")
        pending_files_df = checkpoint(
            pending_files_df.withColumn("status", F.lit("no_header_yet"))
        )
        flagged_df = lookup_join(
            arrived, pending_files_df, ["file_id"], spread_by="line_no"
        )
        pending_log.append(flagged_df.filter(F.isnotnull("status")), batch_id)
        ready_dfs = [flagged_df.filter(F.isnull("status")), prior_headers_df]

    resolved_df = (
        pending_log.read()
        .filter(is_prior_batch)
        .join(new_headers_df, "file_id", "semi")
    )
    if not resolved_df.isEmpty():
        ready_dfs.append(checkpoint(resolved_df))
    return union_all(df.select(EXTRACT_LINE_SCHEMA.names) for df in ready_dfs)
