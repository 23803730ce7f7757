"""Job output directory on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from platform import python_version

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight import __version__
from wardlight.session import run_concurrently, configure_checkpoint_dir

RUN_METADATA_FILE = "_wardlight_run.json"

DataFrameOrFactory = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Folder:
    """Read and write named Parquet tables and small JSON documents under a root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, output: str | None) -> "Folder":
        """Initialize ``output``, defaulting to a new folder under the shared checkpoint directory.

        Reruns overwrite a job's tables. To protect unrelated files, the folder must be new, empty
        or contain the ``RUN_METADATA_FILE`` of a previous job. That file records the latest job's
        name, start time and software versions.
        """
        folder = cls(
            spark,
            str(
                output or f"{configure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
            ),
        )
        file_system, root = folder._locate(".")
        is_non_empty = (
            file_system.exists(root) and len(file_system.listStatus(root)) > 0
        )
        if is_non_empty and not folder.has(RUN_METADATA_FILE):
            raise FileExistsError(
                f"{folder.root} holds files that no wardlight job wrote."
            )
        versions = {
            "wardlight": __version__,
            "spark": spark.version,
            "python": python_version(),
        }
        started_at = datetime.now(UTC).isoformat(timespec="seconds")
        folder.write_json(
            RUN_METADATA_FILE,
            {"job": job, "started_at": started_at, "versions": versions},
        )
        return folder

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the full path of a file or directory under the root."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the absolute root URI, for readers unaware of Hadoop's default file system."""
        file_system, path = self._locate(".")
        return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def fingerprint(self, name: str) -> list[int]:
        """Return a path's file count, size in bytes and modification time, for change detection."""
        file_system, path = self._locate(name)
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table in overwrite mode and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrameOrFactory]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back.

        If building a DataFrame triggers Spark jobs, pass a factory so those run concurrently too.
        """

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        written_dfs = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it does not exist."""
        paths = [self.path(name)] if self.has(name) else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def write_json(self, name: str, document: object) -> None:
        """Write a small document as a single JSON file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a document written by ``write_json``."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
