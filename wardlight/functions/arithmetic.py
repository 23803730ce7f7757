"""Sums and ratios that never fail on division by zero, with or without ANSI mode."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right. The result is null if any input is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns), F.lit(True))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def clipped_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clipped to a minimum of 1. Null if either input is null."""
    return numerator / F.when(denominator < 1, 1).otherwise(denominator)
