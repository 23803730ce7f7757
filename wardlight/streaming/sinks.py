"""Parquet sinks and helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from wardlight.session import checkpoint, default_settings
from wardlight.sources.folder import Folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Keep state on disk in RocksDB instead of on the executor heap. With changelog checkpointing,
# each batch uploads only its state changes.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, folder: Folder, name: str, large_state: bool = False
) -> StreamingQuery:
    """Start a query that processes all available input, resuming from the checkpoint ``name``.

    With ``large_state``, ``LARGE_STATE_CONFIG`` is applied to this query only. Values already set
    on the session take precedence.
    """
    writer = writer.option("checkpointLocation", folder.path(f"checkpoints/{name}"))
    with default_settings(folder.spark, LARGE_STATE_CONFIG if large_state else {}):
        return writer.trigger(availableNow=True).start()


def start_append_stream(
    stream_df: DataFrame, folder: Folder, name: str
) -> StreamingQuery:
    """Append a stream to the table ``name``; the file sink's log ensures exactly-once writes."""
    writer = stream_df.writeStream.format("parquet").option("path", folder.path(name))
    return start(writer, folder, name)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by ``batch_id``; a replayed batch overwrites its partition."""

    folder: Folder
    name: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its partition and read it back."""
        return self.folder.write(
            f"{self.name}/batch_id={batch_id}", batch_df.select(self.schema.names)
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``batch_id``. Filtering on that column prunes partitions."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return self.folder.read_or_empty(self.name, schema)


@dataclass(frozen=True)
class KeyedTable:
    """A small Parquet table, such as running totals, that is fully rewritten every micro-batch."""

    folder: Folder
    name: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.folder.read_or_empty(self.name, self.schema)

    def follow(
        self, aggregates_df: DataFrame, large_state: bool = False
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation by key."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(self.keys), "anti").unionByName(
                updates_df
            )

        writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.merge(batch_df, batch_id, upsert)
        )
        return start(writer, self.folder, self.name, large_state)

    def merge(
        self, updates_df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> None:
        """Overwrite the table with ``merge_fn(existing_df, updates_df)``, exactly once per batch.

        The result is fully written to a staging table before the target is overwritten. A batch
        replayed after an interruption reuses its staged result and only repeats the overwrite, so
        even additive merges are idempotent.
        """
        staging_table = f"{self.name}_staging"
        success_marker = f"{staging_table}/_batch_{batch_id}"
        # Materialize the batch even on replay: Spark only commits state once the batch is consumed.
        updates_df = checkpoint(updates_df)
        if not self.folder.has(success_marker):
            self.folder.write(staging_table, merge_fn(self.read(), updates_df))
            self.folder.write_json(success_marker, {})
        self.folder.write(self.name, self.folder.read(staging_table, self.schema))
