"""Read raw hospital CSV files into DataFrames of numbered lines."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_position


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Read files, directories or globs as ``file_id``, ``line_no``, ``exported_at``, ``line_text``.

    ``file_id`` defaults to a hash of the file path and ``exported_at`` to the modification time;
    ``manifest_df`` can override both by ``file_name``. LF, CRLF and CR line endings are supported,
    and a byte order mark is dropped. Large files are read in splits, so line numbers are derived
    from the split offset and the line's position within the split.
    """
    lines_df = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        "_metadata.file_name",
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    if manifest_df is not None:
        metadata_columns = ["file_id", "exported_at"]
        entries_df = manifest_df.select(
            "file_name", F.struct(*metadata_columns).alias("entry")
        )
        lines_df = lookup_join(
            lines_df, entries_df, ["file_name"], spread_by="line_text"
        ).withColumns(
            {name: F.coalesce(F.col("entry")[name], name) for name in metadata_columns}
        )
    numbered_df = with_position(
        lines_df, ["file_id"], ["split_start", "place"], "line_no"
    )
    return numbered_df.select("file_id", "line_no", "exported_at", "line_text")


def normalize_headers(lines_df: DataFrame) -> DataFrame:
    """Normalize header names to match the encounter schema, e.g. ``A1Cresult`` to ``a1cresult``."""
    line_text = F.col("line_text")
    normalized_text = F.when(
        F.col("line_no") == 1, _normalize_header(line_text)
    ).otherwise(line_text)
    return lines_df.withColumn("line_text", normalized_text)


def _normalize_header(header: Column) -> Column:
    cleaned_header = F.translate(header, f'{ascii_uppercase}-"', f"{ascii_lowercase}_")
    names = F.transform(F.split(cleaned_header, ","), lambda name: F.trim(name))
    renamed = F.transform(
        names, lambda name: F.when(name == "change", "med_change").otherwise(name)
    )
    return F.array_join(renamed, ",")
