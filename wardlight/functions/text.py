"""String expressions for missing values, feature crosses and feature name sanitisation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.schema import MISSING_MARKER

NULL_CATEGORY = "nan"


def fill_null(column: Column | str, fill_value: str) -> Column:
    """Replace nulls with ``fill_value``."""
    return F.coalesce(column, F.lit(fill_value))


def missing_marker_to_null(column: str) -> Column:
    """Replace values equal to ``MISSING_MARKER`` with null."""
    return F.when(F.col(column) != MISSING_MARKER, F.col(column))


def as_category(column: str) -> Column:
    """Cast the column to string, treating null as a separate category."""
    return fill_null(F.col(column).cast("string"), NULL_CATEGORY)


def as_categories(columns: Iterable[str]) -> dict[str, Column]:
    """Return the ``as_category`` expression for each column, keyed by column name."""
    return {name: as_category(name) for name in columns}


def cross_categories(left: Column, right: Column) -> Column:
    """Concatenate two categories with an underscore. Null if either input is null."""
    return F.concat(left, F.lit("_"), right)


def concat_sorted(
    values: Iterable[Column | str], separator: str, distinct: bool = False
) -> Column:
    """Concatenate non-null values in code point order, so the result is independent of input order."""
    items = F.array(*values)
    return F.array_join(
        F.sort_array(F.array_distinct(items) if distinct else items), separator
    )


def sanitize_name(raw_name: Column) -> Column:
    """Return a non-empty name of ASCII letters, digits and underscores with no leading digit."""
    name = F.btrim(F.regexp_replace(raw_name, r"\W+", "_"), F.lit("_"))
    return F.when(name == "", "feature").otherwise(
        F.regexp_replace(name, r"^(?=\d)", "f_")
    )
