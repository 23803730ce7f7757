"""Group rare categories into a fallback category, based on training set frequencies."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.lookups import first_match
from wardlight.functions.text import as_categories, as_category
from wardlight.operators.counting import value_counts, with_top_flag
from wardlight.operators.joins import map_values_from_lookup
from wardlight.schema import ENCOUNTER_ID
from wardlight.session import checkpoint


@dataclass(frozen=True)
class SupportRule:
    """Frequency thresholds for keeping a value of ``column`` as its own category.

    A value needs at least ``min_rows`` training rows and, if ``top`` is set, must be among the
    ``top`` most frequent values.
    """

    column: str
    min_rows: int = 1
    top: int | None = None
    other: str | None = None

    @property
    def fallback(self) -> str:
        """The category assigned to values that do not meet the thresholds."""
        return self.other or f"{self.column}_Other"


def _category_columns(rules: Sequence[SupportRule]) -> dict[str, Column]:
    return as_categories(rule.column for rule in rules)


def _lookup_rule_setting(rules: Sequence[SupportRule], setting: str) -> Column:
    """Look up ``setting`` on the rule that matches each row's ``column_name``."""
    column = F.col("column_name")
    return first_match(
        ((column == rule.column, getattr(rule, setting)) for rule in rules), None
    )


def fit_support(train_df: DataFrame, rules: Sequence[SupportRule]) -> DataFrame:
    """Return ``train_rows`` and the mapped ``category`` per ``column_name`` and ``value``."""
    counts_df = checkpoint(value_counts(train_df, _category_columns(rules)))
    top_limits = {rule.column: rule.top for rule in rules if rule.top is not None}
    is_frequent = F.col("is_top") & (
        F.col("n") >= _lookup_rule_setting(rules, "min_rows")
    )
    return with_top_flag(counts_df, top_limits).select(
        "column_name",
        "value",
        F.col("n").alias("train_rows"),
        F.when(is_frequent, F.col("value"))
        .otherwise(_lookup_rule_setting(rules, "fallback"))
        .alias("category"),
    )


def apply_support(
    frame: DataFrame, support: DataFrame, rules: Sequence[SupportRule]
) -> DataFrame:
    """Replace values that are rare in or absent from ``support`` with their column's fallback."""
    frequent_df = support.filter(F.col("category") == F.col("value")).drop("train_rows")
    fallbacks = {rule.column: rule.fallback for rule in rules}
    return map_values_from_lookup(frame, frequent_df, _category_columns(rules)).fillna(
        fallbacks
    )


def compare_with_support(
    frame: DataFrame, support: DataFrame, rules: Sequence[SupportRule]
) -> DataFrame:
    """Full outer join the value counts of ``frame`` with the fitted ``support``.

    Each value gets its ``category``, ``train_rows`` and row count ``n`` in ``frame``. Aggregating
    before the join avoids skew from hot keys.
    """
    return (
        value_counts(frame, _category_columns(rules))
        .join(support, ["column_name", "value"], "full")
        .fillna(0)
        .withColumn(
            "category", F.coalesce("category", _lookup_rule_setting(rules, "fallback"))
        )
    )


def support_report(
    test_df: DataFrame, support: DataFrame, rules: Sequence[SupportRule]
) -> DataFrame:
    """Report how ``support`` affects train and test cardinality and row counts per ``feature``.

    If test has fallback rows and train has none, ``donor_value`` is the lowest-ranked training
    value. ``ensure_fallback_rows`` reassigns one of its rows to the fallback, and the reported
    counts already include that change.
    """
    in_train = F.col("train_rows") > 0
    in_test = F.col("n") > 0
    is_fallback = F.col("category") == _lookup_rule_setting(rules, "fallback")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    train_fallback_rows = sum_if("train_rows", is_fallback)
    test_fallback_rows = sum_if("n", is_fallback)
    rarest = F.max(
        F.when(in_train, F.struct((-F.col("train_rows")).alias("minus_rows"), "value"))
    )
    needs_donor = (
        (train_fallback_rows == 0) & (test_fallback_rows > 0) & rarest.isNotNull()
    )
    donor_is_singleton = to_indicator(needs_donor & (rarest.minus_rows == -1))
    train_fallback_rows += to_indicator(needs_donor)
    train_retained_count = F.count_if(in_train & ~is_fallback) - donor_is_singleton
    test_retained_count = F.count_if(in_test & ~is_fallback)
    return (
        compare_with_support(test_df, support, rules)
        .groupBy(F.col("column_name").alias("feature"))
        .agg(
            F.count_if(in_train).alias("train_unique_before"),
            (train_retained_count + to_indicator(train_fallback_rows > 0)).alias(
                "train_unique_after"
            ),
            F.count_if(in_test).alias("test_unique_before"),
            (test_retained_count + to_indicator(test_fallback_rows > 0)).alias(
                "test_unique_after"
            ),
            sum_if("n", ~in_train).alias("unseen_test_rows"),
            train_fallback_rows.alias("train_fallback_rows"),
            test_fallback_rows.alias("test_fallback_rows"),
            F.when(needs_donor, rarest.value).alias("donor_value"),
        )
    )


def ensure_fallback_rows(
    train_df: DataFrame, report_df: DataFrame, rules: Sequence[SupportRule]
) -> DataFrame:
    """Reassign one training row to the fallback for each feature that has a ``donor_value``.

    This ensures that an encoder fitted on train has an indicator for the fallback rows in test.
    The donor values come from ``support_report``, and the matching row with the lowest
    ``encounter_id`` is reassigned.
    """
    donor_values = dict(report_df.select("feature", "donor_value").dropna().collect())
    if not donor_values:
        return train_df
    donor_ids = train_df.agg(
        *(
            F.min(F.when(as_category(name) == value, F.col(ENCOUNTER_ID))).alias(name)
            for name, value in donor_values.items()
        )
    ).first()
    fallbacks = {rule.column: rule.fallback for rule in rules}

    def replace_donor_value(name: str) -> Column:
        is_donor = F.col(ENCOUNTER_ID) == donor_ids[name]
        return F.when(is_donor, fallbacks[name]).otherwise(F.col(name))

    return train_df.withColumns(
        {name: replace_donor_value(name) for name in donor_values}
    )
