"""Transforms that are fitted on the training set and applied to both train and test."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import scaling, support
from wardlight.operators.cohort import TEST, TRAIN, union_train_test, split_by_dataset
from wardlight.operators.encoding import OneHotEncoding, full_layout, with_safe_names
from wardlight.operators.support import SupportRule
from wardlight.schema import COUNT_COLUMNS, ENCOUNTER_ID
from wardlight.session import run_concurrently
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_test, read_train

RAW_SUPPORT_RULES = (
    SupportRule("medical_specialty", min_rows=30, top=140),
    SupportRule("diag_1", min_rows=25, top=180),
    SupportRule("payer_code"),
)
HIGH_CARDINALITY_COLUMNS = ("race", "age", "payer_code", "medical_specialty", "diag_1")


def standardize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize train and test count columns using the training mean and standard deviation."""
    train = read_train(spark, data_dir)
    combined_df = union_train_test(train, read_test(spark, data_dir)).select(
        "dataset", ENCOUNTER_ID, *COUNT_COLUMNS
    )
    return scaling.standardize(
        combined_df, scaling.fit_standard_scaler(train, COUNT_COLUMNS)
    )


def skew_transform_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 1.0,
) -> DataFrame:
    """Log-transform count columns that are skewed in train, and report skewness before and after.

    Writes the ``skew_audit`` table and the transformed ``train`` and ``test`` tables.
    """
    folder = Folder.for_job(spark, "skew", output)
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    audit_df = folder.write(
        "skew_audit", scaling.audit_skewness(train, test, COUNT_COLUMNS, threshold)
    )
    transformed_df = scaling.apply_log_transform(
        union_train_test(train, test), scaling.get_log_transformed_columns(audit_df)
    )
    folder.write_all(split_by_dataset(transformed_df))
    return audit_df.orderBy(F.abs("skew_before").desc())


def category_support_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse categories that are rare in train, and report the effect on train and test.

    Writes the fitted ``support`` table for reuse, the ``support_report``, and the mapped ``train``
    and ``test`` tables.
    """
    folder = Folder.for_job(spark, "support", output)
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    train, test = collapse_rare_categories(folder, train, test, RAW_SUPPORT_RULES)
    folder.write_all({TRAIN: train, TEST: test})
    return folder.read("support_report").drop("donor_value")


def collapse_rare_categories(
    folder: Folder, train: DataFrame, test: DataFrame, rules: Sequence[SupportRule]
) -> tuple[DataFrame, DataFrame]:
    """Collapse rare categories in train and test, and write ``support`` and ``support_report``."""
    support_df = folder.write("support", support.fit_support(train, rules))
    report_df, train, test = run_concurrently(
        folder.spark,
        [
            partial(
                folder.write,
                "support_report",
                support.support_report(test, support_df, rules),
            ),
            partial(support.apply_support, train, support_df, rules),
            partial(support.apply_support, test, support_df, rules),
        ],
    )
    return support.ensure_fallback_rows(train, report_df, rules), test


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training set's one-hot feature layout, with names sanitized for ML libraries."""
    layout = with_safe_names(full_layout(read_train(spark, data_dir)))
    return layout.select("feature_index", "raw_name", "safe_name", "still_clashes")


def one_hot_with_infrequent(
    spark: SparkSession,
    data_dir: str,
    min_frequency: float = 0.01,
    max_categories: int = 10,
) -> DataFrame:
    """One-hot encode the high-cardinality columns.

    Groups infrequent values, caps the number of categories and drops a reference category.
    """
    train = read_train(spark, data_dir).select(ENCOUNTER_ID, *HIGH_CARDINALITY_COLUMNS)
    test = read_test(spark, data_dir).select(ENCOUNTER_ID, *HIGH_CARDINALITY_COLUMNS)
    encoding = OneHotEncoding.fit(train, min_frequency, max_categories, drop_first=True)
    return encoding.transform(union_train_test(train, test))
