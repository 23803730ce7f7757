"""Job that runs the full exploratory data analysis of the training cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import care_context, medications
from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.diagnoses import comorbidities
from wardlight.operators import (
    association,
    cleaning,
    enrichment,
    profiling,
    quality,
    rates,
)
from wardlight.operators.cohort import (
    get_labelled_encounters,
    union_train_test,
    get_unlabelled_encounters,
)
from wardlight.plans import risk_tables
from wardlight.plans.associations import count_column_correlations
from wardlight.plans.data_quality import get_measure_columns
from wardlight.schema import (
    DIAGNOSIS_COLUMNS,
    DRUG_COLUMNS,
    ENCOUNTER_ID,
    OUTCOME,
    text_columns,
)
from wardlight.session import checkpoint, run_concurrently, repartition_if_small
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table, read_test, read_train

ENRICHED_CATEGORIES = (
    *risk_tables.DEMOGRAPHICS,
    "payer_code",
    "admission_source_id",
    "med_adjusted_binary",
    "insulin",
    OUTCOME,
    "count_adjusted_up",
    "count_adjusted_down",
    *DIAGNOSIS_COLUMNS,
    "a1cresult",
    "specialty_logic",
)


def enrich_for_exploration(cohort: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map codes to broad groups and drugs to Yes/No, and add comorbidity and dose-change features.

    The specialty group from the ``dictionary`` lookup table is added as ``specialty_logic``.
    """
    drug_states = F.col("_drug_states")
    dose_changed = medications.any_equal_to(drug_states, medications.DOSE_CHANGES)
    return (
        enrichment.with_specialty_group(cohort, dictionary)
        .withColumnRenamed("specialty_group", "specialty_logic")
        .withColumn("_drug_states", medications.drug_states())
        .transform(enrichment.group_diagnoses)
        .withColumns(
            {
                **comorbidities(DIAGNOSIS_COLUMNS),
                "payer_code": care_context.payer_group(),
                "admission_source_id": care_context.admission_source_group(
                    keep_minor=True
                ),
                "med_adjusted_binary": to_indicator(dose_changed),
                "count_adjusted_up": medications.count_containing(drug_states, "Up"),
                "count_adjusted_down": medications.count_containing(
                    drug_states, "Down"
                ),
                "adj_med_ratio": medications.changes_per_medication(drug_states),
                **{
                    name: F.when(
                        medications.is_possibly_prescribed(F.col(name)), "Yes"
                    ).otherwise("No")
                    for name in DRUG_COLUMNS
                },
            }
        )
        .drop("_drug_states")
    )


def explore_cohort_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the data, enrich the cohort, write all exploratory tables and rank the features.

    Failed quality gates are reported without stopping the job, and rows without a valid outcome are
    written to ``quarantined_outcomes``. Returns the ``feature_influence`` of the ``enriched_cohort``.
    """
    folder = Folder.for_job(spark, "exploration", output)
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    quality.validate_encounter_datasets(train_df, test_df)
    specialty_lookup_df = read_table(spark, data_dir, "specialty_groups")
    report_tasks = [
        partial(
            _write_feature_reports,
            folder,
            get_labelled_encounters(train_df),
            specialty_lookup_df,
        ),
        partial(_write_value_count_reports, folder, get_labelled_encounters(train_df)),
        partial(
            _write_full_scan_reports, folder, train_df, test_df, specialty_lookup_df
        ),
    ]
    return run_concurrently(spark, report_tasks)[0]


def _write_value_count_reports(folder: Folder, cohort: DataFrame) -> None:
    """Write the per-column reports, reusing one value-count aggregation over all string columns."""
    counts_df = checkpoint(rates.outcome_counts(cohort, text_columns(cohort)))
    written_tables = folder.write_all(
        {
            "column_profile": profiling.profile_columns(
                cohort.drop("label"), counts_df
            ),
            "rates_by_demographics": rates.outcome_rates_from_counts(
                counts_df, risk_tables.DEMOGRAPHICS
            ),
            "rates_by_diagnosis": risk_tables.diagnosis_rates(counts_df),
            "rates_by_a1c_result": risk_tables.a1c_rates(counts_df),
            "rates_by_medication": risk_tables.medication_rates(counts_df),
        }
    )
    folder.write(
        "missing_values",
        profiling.missing_value_summary(written_tables["column_profile"]),
    )


def _write_full_scan_reports(
    folder: Folder, train: DataFrame, test: DataFrame, dictionary: DataFrame
) -> None:
    cohort_df = get_labelled_encounters(train)
    folder.write_all(
        {
            "gate_report": quality.gate_report(train, test),
            "class_balance": quality.class_balance(union_train_test(train, test)),
            "quarantined_outcomes": get_unlabelled_encounters(train),
            "diagnosis_audit": cleaning.missing_diagnoses(cohort_df),
            "rates_by_care_context": risk_tables.care_context_rates(
                cohort_df, dictionary
            ),
            "correlation_matrix": count_column_correlations(cohort_df),
        }
    )


def _write_feature_reports(
    folder: Folder, cohort: DataFrame, dictionary: DataFrame
) -> DataFrame:
    enriched_df = enrich_for_exploration(
        repartition_if_small(cohort, ENCOUNTER_ID), dictionary
    )
    enriched_df = folder.write("enriched_cohort", enriched_df)
    measure_columns = get_measure_columns(enriched_df.drop("label"))

    def compute_feature_influence() -> DataFrame:
        return association.class_correlations(enriched_df).orderBy(
            F.desc("influence_score")
        )

    compute_associations = partial(
        association.cramers_v_matrix, enriched_df, ENRICHED_CATEGORIES
    )
    written_tables = folder.write_all(
        {
            "numeric_outliers": partial(
                profiling.outlier_summary, enriched_df, measure_columns
            ),
            "feature_influence": compute_feature_influence,
            "association_matrix": compute_associations,
            "rare_category_values": profiling.rare_values(enriched_df),
        }
    )
    folder.write(
        "rare_categories",
        profiling.rare_value_summary(written_tables["rare_category_values"]),
    )
    return written_tables["feature_influence"]
