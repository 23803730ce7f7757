"""Data quality gates: reports that count violations, and checks that fail the job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, percent
from wardlight.functions.outcome import has_valid_outcome
from wardlight.operators.cohort import TEST, TRAIN, dataset_count_aggs, union_train_test
from wardlight.operators.counting import value_counts
from wardlight.schema import ID_COLUMNS, OUTCOME, REQUIRED_COLUMNS


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that downstream steps rely on."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``DataQualityError`` listing any required columns missing from the table."""
    missing_columns = [
        column for column in sorted(set(required)) if column not in df.columns
    ]
    if missing_columns:
        raise DataQualityError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_matching_columns(train: DataFrame, test: DataFrame) -> None:
    """Raise ``DataQualityError`` unless both datasets have the same columns in the same order."""
    if train.columns != test.columns:
        mismatched_columns = sorted(set(train.columns) ^ set(test.columns))
        detail = (
            f"in name: {', '.join(mismatched_columns)}"
            if mismatched_columns
            else "in order"
        )
        raise DataQualityError(f"The columns of train and test differ {detail}")


def validate_encounter_datasets(train: DataFrame, test: DataFrame) -> None:
    """Validate that both datasets have matching columns, including the ids and the outcome."""
    require_columns(train, REQUIRED_COLUMNS, TRAIN)
    require_columns(test, REQUIRED_COLUMNS, TEST)
    require_matching_columns(train, test)


def require_gates_passed(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing any failed gates in the given ``gate_report`` rows."""
    failures = sorted(report_df.filter(~F.col("passed")).collect())
    if failures:
        details = "; ".join(
            f"{row.gate} ({row.subject}): {row.violations}" for row in failures
        )
        raise DataQualityError(f"Quality gates breached: {details}")


def find_overlapping_ids(
    train: DataFrame, test: DataFrame, id_columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return each non-null id that appears in both datasets, with its row count in each.

    The datasets are unioned and aggregated rather than joined, so skewed ids are not a problem.
    """
    combined_df = union_train_test(train.select(*id_columns), test.select(*id_columns))
    return (
        value_counts(combined_df, id_columns, dataset_count_aggs())
        .filter(
            F.isnotnull("value") & (F.col("train_rows") > 0) & (F.col("test_rows") > 0)
        )
        .select(
            F.col("column_name").alias("id_column"),
            F.col("value").alias("id_value"),
            "train_rows",
            "test_rows",
        )
    )


def _count_dataset_violations(df: DataFrame, dataset: str) -> DataFrame:
    row_count = F.count("*")
    valid_count = F.count_if(has_valid_outcome())
    non_null_count = sum_columns(F.count(column) for column in df.columns)
    return df.agg(
        F.lit(dataset).alias("subject"),
        (F.count(OUTCOME) - valid_count).alias("unexpected_labels"),
        (row_count - valid_count).alias("unmapped_labels"),
        (row_count * len(df.columns) - non_null_count).alias("null_cells"),
    ).unpivot("subject", None, "gate", "violations")


def gate_report(
    train: DataFrame, test: DataFrame, id_columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the ``violations`` count and ``passed`` flag for each ``gate`` and ``subject``.

    Each dataset is checked for invalid outcomes, outcomes that map to no class, and null values.
    Each id column is checked for train/test overlap. Only missing or mismatched columns raise an
    error.
    """
    validate_encounter_datasets(train, test)
    overlap_df = (
        find_overlapping_ids(train, test, id_columns)
        .agg(
            F.lit("id_overlap").alias("gate"),
            *(
                F.count_if(F.col("id_column") == name).alias(name)
                for name in id_columns
            ),
        )
        .unpivot("gate", None, "subject", "violations")
    )
    return (
        overlap_df.unionByName(_count_dataset_violations(train, TRAIN))
        .unionByName(_count_dataset_violations(test, TEST))
        .withColumn("passed", F.col("violations") == 0)
    )


def class_balance(
    combined_df: DataFrame, minority_threshold_pct: float = 5
) -> DataFrame:
    """Return each outcome's count and percentage per ``dataset``, including null and invalid."""
    counts_df = combined_df.groupBy("dataset", OUTCOME).agg(F.count("*").alias("n"))
    dataset_sizes_df = counts_df.groupBy("dataset").agg(F.sum("n").alias("rows"))
    return counts_df.join(F.broadcast(dataset_sizes_df), "dataset").select(
        *counts_df.columns,
        percent(F.col("n"), F.col("rows")).alias("percentage"),
        (F.col("n") * 100 < F.col("rows") * minority_threshold_pct).alias("is_small"),
    )
