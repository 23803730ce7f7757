"""Data quality checks and profiling jobs that validate the encounter tables for training."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import cleaning, profiling, quality
from wardlight.operators.cohort import union_train_test
from wardlight.schema import get_numeric_columns
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_test, read_train


def quality_gates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the violations of each quality gate in train and test, and write ``gate_report``.

    Violations are reported without failing the job. Missing or mismatched columns do fail it.
    """
    report_df = quality.gate_report(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )
    return Folder.for_job(spark, "gates", output).write("gate_report", report_df)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of train and test, including missing and invalid outcomes."""
    return quality.class_balance(
        union_train_test(read_train(spark, data_dir), read_test(spark, data_dir))
    )


def leaked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounter and patient IDs that appear in both train and test."""
    return quality.find_overlapping_ids(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )


def column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute exact column statistics, and write ``column_profile`` and ``missing_values``."""
    folder = Folder.for_job(spark, "profile", output)
    profile_df = folder.write(
        "column_profile", profiling.profile_columns(read_train(spark, data_dir))
    )
    folder.write("missing_values", profiling.missing_value_summary(profile_df))
    return profile_df


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column cheaply, using approximate distinct counts and quartiles."""
    return profiling.approx_profile_columns(read_train(spark, data_dir))


def diagnosis_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing diagnosis codes, split by whether ``number_diagnoses`` explains them."""
    return cleaning.missing_diagnoses(read_train(spark, data_dir))


def get_measure_columns(encounters_df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding ``_id`` columns, which hold identifiers or codes."""
    return [
        name for name in get_numeric_columns(encounters_df) if not name.endswith("_id")
    ]


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numeric column's values that lie more than 1.5 IQR below Q1 or above Q3."""
    encounters_df = read_train(spark, data_dir)
    return profiling.outlier_summary(encounters_df, get_measure_columns(encounters_df))


def rare_categories(
    spark: SparkSession, data_dir: str, below_pct: float = 1.0
) -> DataFrame:
    """List the values with a frequency under ``below_pct`` percent, one row per text column."""
    rare_df = profiling.rare_values(read_train(spark, data_dir), below_pct)
    return profiling.rare_value_summary(rare_df, list_values=True)


def rare_category_values(
    spark: SparkSession, data_dir: str, below_pct: float = 1.0
) -> DataFrame:
    """Return one row per rare value, which also scales to high-cardinality columns."""
    return profiling.rare_values(read_train(spark, data_dir), below_pct).drop(
        "n_categories"
    )
