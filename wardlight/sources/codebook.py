"""Parse and apply the codebook, a CSV file of concatenated code-to-description lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.delimited import csv_fields, strict_integer
from wardlight.functions.lookups import first_match
from wardlight.operators.joins import map_values_from_lookup
from wardlight.session import collect_bounded

MAX_CODE_LISTS = 1_000


def parse_code_lists(lines_df: DataFrame) -> DataFrame:
    """Parse into one row per list and code: ``code_column``, ``code`` and ``description``.

    A line whose second field is ``description`` is the header of the list named by its first field.
    Duplicate codes keep their first entry. Blank and ``NULL`` descriptions become null.
    """
    fields = csv_fields(F.col("line_text"))
    parsed_df = lines_df.select(
        "line_no", F.get(fields, 0).alias("key"), F.get(fields, 1).alias("text")
    )
    is_header = F.col("text").eqNullSafe("description")
    headers = collect_bounded(
        parsed_df.filter(is_header), MAX_CODE_LISTS, "lists in the code book"
    )
    list_name = first_match(
        (
            (F.col("line_no") > header.line_no, header.key)
            for header in sorted(headers, reverse=True)
        ),
        default=F.lit(None).cast("string"),
    )
    description = F.trim("text")
    return (
        parsed_df.filter(~is_header)
        .select(
            list_name.alias("code_column"),
            strict_integer(F.col("key"), "int").alias("code"),
            F.when(~description.isin("", "NULL"), description).alias("description"),
            "line_no",
        )
        .dropna(subset=["code_column", "code"])
        .groupBy("code_column", "code")
        .agg(F.min_by("description", "line_no").alias("description"))
    )


def map_codes_to_descriptions(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace codes with descriptions from each column's code list, defaulting to ``Unknown``."""
    lookup_df = codes_df.select(
        "code_column", F.col("code").cast("string"), "description"
    )
    lookup_keys = {name: F.col(name).cast("string") for name in columns}
    return map_values_from_lookup(df, lookup_df, lookup_keys).fillna(
        "Unknown", list(columns)
    )
