"""Final data quality checks on the train and test feature tables before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import nested_literal
from wardlight.functions.text import as_category, cross_categories
from wardlight.operators.cohort import TEST, TRAIN, drop_non_feature_columns
from wardlight.operators.encoding import INDICATOR_MARK
from wardlight.operators.quality import (
    DataQualityError,
    require_matching_columns,
    require_columns,
)
from wardlight.schema import (
    ACTIVE_CATEGORIES,
    CLASSES,
    get_numeric_columns,
    text_columns,
)
from wardlight.session import checkpoint, union_all


def compute_feature_checks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count the rows, indicator columns, other columns and null feature values per ``dataset``.

    Indicators may be sparse entries in ``active_categories``, dense columns, or string columns that
    are not yet encoded; their count is taken from train. Raises ``DataQualityError`` unless both
    datasets have the same columns in the same order and every label is a valid class.
    """
    require_matching_columns(train, test)
    require_columns(train, ["label"], "A feature table")
    features_df = drop_non_feature_columns(train)
    columns = get_numeric_columns(features_df)
    n_dense = sum(INDICATOR_MARK in field.metadata for field in features_df.schema)
    n_indicators = n_dense + _count_sparse_indicators(features_df)
    n_other = len(columns) - n_dense
    datasets = {TRAIN: train, TEST: test}
    null_counts_df = checkpoint(
        union_all(_count_nulls(df, name, columns) for name, df in datasets.items())
    )
    if not null_counts_df.filter("unknown_labels > 0").isEmpty():
        raise DataQualityError(f"A feature table holds labels other than {CLASSES}.")
    column_counts = {
        "total": n_indicators + n_other,
        "indicator": n_indicators,
        "other": n_other,
    }
    return null_counts_df.select(
        "dataset",
        "n",
        *(
            F.lit(n).cast("long").alias(f"{kind}_columns")
            for kind, n in column_counts.items()
        ),
        "null_cells",
        "rows_with_nulls",
        "null_columns",
        (F.col("null_cells") == 0).alias("passed"),
    )


def _count_sparse_indicators(df: DataFrame) -> int:
    text_indicators = [
        cross_categories(F.lit(name), as_category(name)) for name in text_columns(df)
    ]
    sparse_columns = [ACTIVE_CATEGORIES] if ACTIVE_CATEGORIES in df.columns else []
    indicator_names = F.concat(
        F.array(*text_indicators).cast("array<string>"), *sparse_columns
    )
    return df.select(F.explode(indicator_names)).distinct().count()


def _count_nulls(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Count the rows, null values and unknown labels in a dataset.

    Exploding to one row per null value keeps the number of aggregates fixed for any table width.
    """
    names = nested_literal(columns, "array<string>")
    null_flags = F.array(*map(F.isnull, columns))
    null_columns = F.filter(names, lambda _, i: F.col("is_null")[i])
    is_first = F.zeroifnull("gap_no") == 0
    is_valid_label = F.coalesce(F.col("label").isin(*CLASSES), F.lit(False))
    return (
        df.select(
            "label",
            F.explode(F.array(null_flags.cast("array<boolean>"))).alias("is_null"),
        )
        .select("label", F.posexplode_outer(null_columns).alias("gap_no", "gap"))
        .agg(
            F.lit(dataset).alias("dataset"),
            F.count_if(is_first).alias("n"),
            F.count("gap").alias("null_cells"),
            F.count_if(F.col("gap_no") == 0).alias("rows_with_nulls"),
            F.sort_array(F.collect_set("gap")).alias("null_columns"),
            F.count_if(~is_valid_label).alias("unknown_labels"),
        )
    )
