"""Balance the classes of a training set with class weights or SMOTE oversampling."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import first_match
from wardlight.functions.randomness import random_fraction, random_index
from wardlight.operators.cohort import drop_non_feature_columns
from wardlight.operators.joins import with_shuffle_hint
from wardlight.operators.neighbours import nearest_rows
from wardlight.operators.ordering import with_position
from wardlight.operators.scaling import impute_means, fit_standard_scaler
from wardlight.schema import CLASSES, ENCOUNTER_ID, get_numeric_columns
from wardlight.session import checkpoint, collect_bounded, run_concurrently, union_all
from wardlight.sources.tables import create_small_dataframe

SYNTHETIC_SCHEMA = "label int, sample_no long, base_id long, neighbour_id long, gap double, point array<double>"


def count_rows_by_class(cohort: DataFrame) -> dict[int, int]:
    """Return the row count for each ``label`` present, sorted by label."""
    return dict(
        sorted(
            collect_bounded(cohort.groupBy("label").count(), len(CLASSES), "classes")
        )
    )


def balanced_class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return row weights that give each class the same total weight and sum to the row count."""
    total_rows = sum(class_sizes.values())
    weights = (
        (F.col("label") == k, total_rows / (len(class_sizes) * size))
        for k, size in class_sizes.items()
    )
    return first_match(weights, F.lit(None).cast("double"))


def generate_smote_samples(
    cohort: DataFrame, columns: Sequence[str], n_neighbours: int = 5, seed: int = 42
) -> DataFrame:
    """Generate SMOTE samples (Chawla et al., 2002) to bring each class up to the majority size.

    Each ``point`` is interpolated, by a random fraction ``gap``, between a random base row and one
    of its nearest same-class neighbours in the numeric ``columns``, which must not contain nulls.
    Classes with ``n_neighbours`` rows or fewer are skipped.
    """
    spark = cohort.sparkSession
    class_sizes = count_rows_by_class(cohort)
    majority_size = max(class_sizes.values(), default=0)
    minority_sizes = {
        k: size
        for k, size in class_sizes.items()
        if n_neighbours < size < majority_size
    }
    if not minority_sizes:
        return create_small_dataframe(spark, [], SYNTHETIC_SCHEMA)

    point = F.array(*(F.col(name).cast("double") for name in columns)).alias("point")
    minority_df = cohort.filter(F.col("label").isin(*minority_sizes))
    points_df = checkpoint(
        minority_df.select("label", F.col(ENCOUNTER_ID).alias("id"), point)
    )
    neighbours_df, indexed_df = run_concurrently(
        spark,
        [
            partial(
                nearest_rows, points_df, n_neighbours, sum(minority_sizes.values())
            ),
            partial(with_position, points_df, ["label"], ["id"], "member_no"),
        ],
    )
    sample_key = ("label", "sample_no")
    samples_df = union_all(
        spark.range(1, majority_size - size + 1)
        .select(F.lit(k).alias("label"), F.col("id").alias("sample_no"))
        .withColumn("member_no", random_index(size, "base", seed, *sample_key) + 1)
        for k, size in minority_sizes.items()
    )
    neighbour_id = F.col("neighbour_ids")[
        random_index(n_neighbours, "neighbour", seed, *sample_key)
    ]
    neighbour_points_df = points_df.select("id", "point").toDF("neighbour_id", "end")
    start = F.col("point")
    end = F.col("end")
    gap = F.col("gap")
    interpolated = F.array(
        *(start[i] + gap * (end[i] - start[i]) for i in range(len(columns)))
    )
    return (
        samples_df.join(
            with_shuffle_hint(indexed_df.join(with_shuffle_hint(neighbours_df), "id")),
            ["label", "member_no"],
        )
        .withColumns(
            {
                "neighbour_id": neighbour_id,
                "gap": random_fraction("gap", seed, *sample_key),
            }
        )
        .join(with_shuffle_hint(neighbour_points_df), "neighbour_id")
        .select(
            *sample_key,
            F.col("id").alias("base_id"),
            "neighbour_id",
            gap,
            interpolated.alias("point"),
        )
    )


def oversample_with_smote(
    train_df: DataFrame, n_neighbours: int = 5, seed: int = 42
) -> DataFrame:
    """Mean-impute the numeric features and append the rows from ``generate_smote_samples``.

    Numeric features are interpolated. All other columns of a synthetic row, including its id, are
    copied from its base row.
    """
    numeric_columns = get_numeric_columns(drop_non_feature_columns(train_df))
    imputed_df = impute_means(train_df, fit_standard_scaler(train_df, numeric_columns))
    synthetic_df = generate_smote_samples(
        imputed_df, numeric_columns, n_neighbours, seed
    ).select(
        F.col("base_id").alias(ENCOUNTER_ID),
        "label",
        *(F.col("point")[i].alias(name) for i, name in enumerate(numeric_columns)),
    )
    passthrough_df = imputed_df.drop("label", *numeric_columns)
    if passthrough_df.columns != [ENCOUNTER_ID]:
        synthetic_df = synthetic_df.join(
            with_shuffle_hint(passthrough_df), ENCOUNTER_ID
        )
    return imputed_df.unionByName(checkpoint(synthetic_df))
