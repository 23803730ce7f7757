"""Data cleaning and clinical feature engineering jobs, each returning one row per encounter."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions import care_context, medications, utilisation
from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.diagnoses import comorbidities
from wardlight.operators import cleaning, enrichment
from wardlight.schema import DIAGNOSIS_COLUMNS, ENCOUNTER_ID
from wardlight.sources.tables import read_table, read_train


def clean_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop mostly null columns and fill missing values in key categorical columns, keeping all rows."""
    return cleaning.fill_missing(read_train(spark, data_dir))


def clean_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the encounters, dropping rows with unknown race or unexpectedly missing diagnosis codes."""
    return cleaning.drop_incomplete(read_train(spark, data_dir))


def diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each encounter's three diagnosis codes into disease categories."""
    codes_df = read_train(spark, data_dir).select(ENCOUNTER_ID, *DIAGNOSIS_COLUMNS)
    rename_map = {name: f"{name}_group" for name in DIAGNOSIS_COLUMNS}
    return enrichment.group_diagnoses(codes_df).withColumnsRenamed(rename_map)


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag circulatory, respiratory and kidney disease, and diabetes with complications."""
    flags = comorbidities(DIAGNOSIS_COLUMNS)
    grouped_df = enrichment.group_diagnoses(read_train(spark, data_dir))
    return grouped_df.withColumns(flags).select(ENCOUNTER_ID, *flags)


def care_context_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map admission type and source, payer, specialty and A1C result to broad groups."""
    specialty_lookup_df = read_table(spark, data_dir, "specialty_groups")
    return enrichment.with_specialty_group(
        read_train(spark, data_dir), specialty_lookup_df
    ).select(
        ENCOUNTER_ID,
        care_context.admission_type_group().alias("admission_type_group"),
        care_context.admission_source_group().alias("admission_source_group"),
        care_context.payer_group().alias("payer_group"),
        "specialty_group",
        care_context.a1c_group().alias("a1c_group"),
    )


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the drug columns as dose-change counts, flags and an adjustment intensity."""
    features_df = enrichment.with_medication_features(read_train(spark, data_dir))
    return features_df.select(ENCOUNTER_ID, *enrichment.MEDICATION_FEATURES)


def care_intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive procedures per day, lab tests per medication and procedures per diagnosis."""
    ratios = utilisation.care_ratios()
    return read_train(spark, data_dir).withColumns(ratios).select(ENCOUNTER_ID, *ratios)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build interaction features for specialty and age, A1C and dose change, and the three diagnoses."""
    interactions = enrichment.interaction_columns()
    return (
        read_train(spark, data_dir)
        .withColumn("med_was_adjusted", to_indicator(medications.has_dose_change()))
        .withColumns(interactions)
        .select(ENCOUNTER_ID, *interactions)
    )


def diagnosis_combinations(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Label each encounter with its diagnosis combination if it is among the ``top`` most frequent."""
    combinations_df = enrichment.with_diagnosis_combination(
        read_train(spark, data_dir), top
    )
    return combinations_df.select(ENCOUNTER_ID, "diag_combination")
