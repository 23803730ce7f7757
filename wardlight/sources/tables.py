"""Readers for input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.lookups import nested_literal

TRAIN_TABLE = "encounters"
TEST_TABLE = "holdout_encounters"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so missing columns fail instead of reading as null."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training encounters, used for all fitting."""
    return read_table(spark, data_dir, TRAIN_TABLE)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout test encounters, which come from a later cohort."""
    return read_table(spark, data_dir, TEST_TABLE)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per column or coefficient) without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema_ddl}>>"))
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files, reading at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if the path is a glob pattern.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))
