"""Numeric transforms that are fitted on train and applied to any dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.statistics import sample_skewness
from wardlight.operators.cohort import TRAIN, is_in_dataset, union_train_test
from wardlight.operators.counting import reindex_by_column_name, aggregate_per_column

LOG_TRANSFORM = "log1p"

# Mean and standard deviation per column. The mean is None if a column has no non-null values.
ScalerParams = dict[str, Sequence[float | None]]


def fit_standard_scaler(train: DataFrame, columns: Sequence[str]) -> ScalerParams:
    """Compute each column's mean and population standard deviation, using 1 if the latter is 0."""
    moments = F.array(*(F.array(F.avg(name), F.stddev_pop(name)) for name in columns))
    stats = train.agg(moments).first()[0]
    return {name: [mean, stddev or 1.0] for name, (mean, stddev) in zip(columns, stats)}


def standardize(df: DataFrame, params: ScalerParams) -> DataFrame:
    """Replace each column with its z-score, using the fitted mean and standard deviation."""
    return df.withColumns(
        {
            name: (F.col(name) - F.lit(mean)) / stddev
            for name, (mean, stddev) in params.items()
        }
    )


def impute_means(df: DataFrame, params: ScalerParams) -> DataFrame:
    """Cast each column to double and fill nulls with its fitted mean, or 0 if it has none."""
    means = {name: mean or 0.0 for name, (mean, _) in params.items()}
    return df.withColumns({name: F.col(name).cast("double") for name in means}).fillna(
        means
    )


def audit_skewness(
    train: DataFrame, test: DataFrame, columns: Sequence[str], threshold: float = 1.0
) -> DataFrame:
    """Report the train skewness of each ``feature`` before and after ``transform_applied``.

    A column gets ``log1p`` if its skewness is at least ``threshold`` and neither dataset contains a
    negative value. The decision and both skewness values are computed in a single scan.
    """
    train_value = F.when(is_in_dataset(TRAIN), F.col("value"))
    skew_before = sample_skewness(train_value)
    use_log = (skew_before >= threshold) & (F.min("value") >= 0)
    audit_aggs = [
        skew_before.alias("skew_before"),
        F.when(use_log, sample_skewness(F.log1p(train_value)))
        .otherwise(skew_before)
        .alias("skew_after"),
        F.when(use_log, LOG_TRANSFORM).otherwise("none").alias("transform_applied"),
    ]
    combined_df = union_train_test(train.select(*columns), test.select(*columns))
    audit_df = reindex_by_column_name(
        aggregate_per_column(combined_df, columns, audit_aggs), columns
    )
    return audit_df.fillna({"transform_applied": "none"}).withColumnRenamed(
        "column_name", "feature"
    )


def get_log_transformed_columns(audit_df: DataFrame) -> list[str]:
    """Return the names of the columns that ``audit_skewness`` selected for the log transform."""
    log_features_df = audit_df.filter(
        F.col("transform_applied") == LOG_TRANSFORM
    ).select("feature")
    return sorted(row.feature for row in log_features_df.collect())


def apply_log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``log1p`` to each of the given columns, preserving nulls."""
    return df.withColumns({name: F.log1p(name) for name in columns})
