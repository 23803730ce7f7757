"""Jobs that aggregate the training encounters for distribution charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import medications, utilisation
from wardlight.operators import distributions
from wardlight.operators.cohort import get_labelled_encounters
from wardlight.operators.counting import value_counts
from wardlight.operators.quantiles import box_statistics
from wardlight.schema import COUNT_COLUMNS, OUTCOME
from wardlight.sources.tables import read_train

BOX_COLUMNS = (
    "n",
    "q1",
    "q2",
    "q3",
    "whisker_low",
    "whisker_high",
    "n_outliers",
    "notch",
)


def count_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of each count column."""
    return distributions.histograms(read_train(spark, data_dir), COUNT_COLUMNS, bins)


def count_density_by_class(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of each count column per outcome."""
    cohort_df = get_labelled_encounters(read_train(spark, data_dir))
    return distributions.class_kernel_densities(cohort_df, COUNT_COLUMNS, points)


def count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each count column per outcome."""
    counts_df = value_counts(
        get_labelled_encounters(read_train(spark, data_dir)),
        COUNT_COLUMNS,
        by=[OUTCOME],
    )
    box_stats_df = box_statistics(counts_df, ["column_name", OUTCOME])
    return box_stats_df.select(
        F.col("column_name").alias("feature"), OUTCOME, *BOX_COLUMNS
    )


def care_intensity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of procedures per day by admission type and outcome."""
    cohort_df = get_labelled_encounters(read_train(spark, data_dir))
    return _compute_box_stats(
        cohort_df, utilisation.intensity_of_care(), ["admission_type_id", OUTCOME]
    )


def dose_change_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of dose changes per medication for each outcome."""
    ratio = medications.changes_per_medication(medications.drug_states())
    return _compute_box_stats(
        get_labelled_encounters(read_train(spark, data_dir)), ratio, [OUTCOME]
    )


def _compute_box_stats(
    cohort_df: DataFrame, value: Column, group_columns: list[str]
) -> DataFrame:
    counts_df = cohort_df.groupBy(*group_columns, value.alias("value")).agg(
        F.count("*").alias("n")
    )
    return box_statistics(counts_df, group_columns).select(*group_columns, *BOX_COLUMNS)


def lab_medication_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters by number of medications and number of lab procedures.

    One point per distinct pair keeps the scatter plot small enough to render at any data volume.
    ``mean_lab_procedures`` is the mean over all encounters, used as the plot's reference line.
    """
    encounters_df = read_train(spark, data_dir)
    group_columns = ["num_medications", "num_lab_procedures"]
    mean_lab_procedures = encounters_df.agg(F.avg("num_lab_procedures")).first()[0]
    return (
        encounters_df.dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("n"), F.avg("time_in_hospital").alias("mean_days"))
        .withColumn("lab_med_ratio", utilisation.lab_med_ratio())
        .withColumn("mean_lab_procedures", F.lit(mean_lab_procedures).cast("double"))
    )


def titration_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean dose increase and decrease counts per outcome, with 95% confidence intervals."""
    cohort_df = get_labelled_encounters(read_train(spark, data_dir)).withColumn(
        "states", medications.drug_states()
    )
    change_counts = {
        direction: medications.count_containing(cohort_df.states, direction)
        for direction in medications.DOSE_CHANGES
    }
    return distributions.mean_confidence_intervals(
        cohort_df, change_counts, [OUTCOME]
    ).select(
        OUTCOME,
        F.col("column_name").alias("direction"),
        "n",
        F.col("mean").alias("mean_count"),
        "ci_low",
        "ci_high",
    )
