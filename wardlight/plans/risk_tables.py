"""Readmission outcome rates by demographics, diagnosis, care context and treatment.

Only encounters with a valid outcome are included. Tables shared with the exploratory report can
also be built from a labelled cohort, or from any ``outcome_counts`` result covering their columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import care_context, medications
from wardlight.functions.diagnoses import disease_category
from wardlight.functions.text import fill_null, concat_sorted
from wardlight.operators import enrichment, rates
from wardlight.operators.cohort import get_labelled_encounters
from wardlight.operators.ordering import global_rank
from wardlight.schema import DIAGNOSIS_COLUMNS, DRUG_COLUMNS
from wardlight.sources.tables import read_table, read_train

DEMOGRAPHICS = ("race", "gender", "age")


def diagnosis_rates(counts_df: DataFrame) -> DataFrame:
    """Compute outcome rates per diagnosis column and disease category; zero rates become null."""
    return (
        rates.outcome_rates_from_counts(
            counts_df, DIAGNOSIS_COLUMNS, regroup=disease_category
        )
        .replace(0.0, None, subset=list(rates.RATE_COLUMNS))
        .withColumnsRenamed({"attribute": "diag_column", "category": "diagnosis_group"})
    )


def care_context_rates(cohort: DataFrame, specialty_lookup_df: DataFrame) -> DataFrame:
    """Compute outcome rates by payer, admission source, specialty group and dose change."""
    attributes = {
        "payer": care_context.payer_group(),
        "admission_source": care_context.admission_source_group(keep_minor=True),
        "specialty": F.col("specialty_group"),
        "med_adjusted": F.when(medications.has_dose_change(), "Yes").otherwise("No"),
    }
    return rates.outcome_rates(
        enrichment.with_specialty_group(cohort, specialty_lookup_df), attributes
    )


def a1c_rates(counts_df: DataFrame) -> DataFrame:
    """Compute the outcome distribution per A1C result; untested encounters are ``Missing``."""
    a1c_counts_df = counts_df.filter(F.col("column_name") == "a1cresult")
    breakdown_df = rates.outcome_breakdown(a1c_counts_df, fill_null("value", "Missing"))
    return breakdown_df.withColumnsRenamed(
        {"category": "a1c_result", "total": "result_total"}
    )


def medication_rates(counts_df: DataFrame) -> DataFrame:
    """Compute outcome rates per possibly prescribed drug, ranked by early readmission rate."""
    return (
        rates.outcome_rates_from_counts(
            counts_df,
            DRUG_COLUMNS,
            lambda status: medications.is_possibly_prescribed(F.trim(status)),
        )
        .filter("category")
        .select(F.col("attribute").alias("medication"), "n", *rates.RATE_COLUMNS)
        .withColumn("risk_rank", global_rank(F.desc("pct_lt30"), "medication"))
    )


def _load_outcome_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return rates.outcome_counts(
        get_labelled_encounters(read_train(spark, data_dir)), columns
    )


def risk_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by race, gender and age band."""
    return rates.outcome_rates(
        get_labelled_encounters(read_train(spark, data_dir)), DEMOGRAPHICS
    )


def risk_by_diagnosis_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by the disease category of the first, second and third diagnosis."""
    return diagnosis_rates(_load_outcome_counts(spark, data_dir, *DIAGNOSIS_COLUMNS))


def risk_by_care_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by payer group, admission source, specialty group and dose change."""
    specialty_lookup_df = read_table(spark, data_dir, "specialty_groups")
    return care_context_rates(
        get_labelled_encounters(read_train(spark, data_dir)), specialty_lookup_df
    )


def risk_by_a1c_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution for each A1C test result."""
    return a1c_rates(_load_outcome_counts(spark, data_dir, "a1cresult"))


def risk_by_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs by the early readmission rate of encounters where they may be prescribed."""
    return medication_rates(_load_outcome_counts(spark, data_dir, *DRUG_COLUMNS))


def age_specialty_risk_extremes(
    spark: SparkSession, data_dir: str, min_rows: int = 50, each_side: int = 15
) -> DataFrame:
    """Find the highest- and lowest-risk combinations of specialty group and age band."""
    specialty_lookup_df = read_table(spark, data_dir, "specialty_groups")
    cohort = enrichment.with_specialty_group(
        get_labelled_encounters(read_train(spark, data_dir)), specialty_lookup_df
    )
    interaction = enrichment.specialty_by_age("specialty_group").alias("interaction")
    risk_df = rates.readmission_risk(cohort, [interaction], min_rows)
    return rates.risk_extremes(risk_df, "interaction", each_side)


def a1c_medication_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates with and without a dose change at each level of A1C."""
    medication_action = F.when(medications.has_dose_change(), "Adjusted (Up/Down)")
    group_columns = [
        care_context.a1c_group().alias("a1c_group"),
        medication_action.otherwise("No Change/Steady").alias("medication_action"),
    ]
    return rates.readmission_risk(
        get_labelled_encounters(read_train(spark, data_dir)), group_columns
    )


def diagnosis_triad_risk(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Rank frequent triples of disease categories by readmission rate."""
    cohort = enrichment.group_diagnoses(
        get_labelled_encounters(read_train(spark, data_dir))
    )
    triad = concat_sorted(DIAGNOSIS_COLUMNS, " + ").alias("triad")
    # A global rank is safe here: the 14 disease categories form at most 560 triples.
    rank = global_rank(F.desc("risk_rate"), "triad")
    return rates.readmission_risk(cohort, [triad], min_rows).withColumn(
        "risk_rank", rank
    )
