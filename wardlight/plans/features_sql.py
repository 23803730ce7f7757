"""DuckDB SQL queries for the outputs of the cleaning and feature jobs."""

from wardlight.plans import common_sql as common
from wardlight.plans.common_sql import clipped_ratio, count_drugs, render_per_column
from wardlight.schema import DIAGNOSIS_COLUMNS

_MISSING_MARKER_TO_NULL = render_per_column("nullif(@, '?') AS @", common.TEXT_COLUMNS)
_FILL_UNKNOWN = render_per_column(
    "coalesce(@, 'Unknown') AS @", ["race", "gender", "payer_code", "medical_specialty"]
)


def fill_missing_sql(table: str) -> str:
    """Return a query that cleans the encounters in ``table`` by filling missing values, keeping all rows."""
    return f"""
    SELECT * EXCLUDE (weight, max_glu_serum) REPLACE (
        {_FILL_UNKNOWN}, coalesce(a1cresult, 'None') AS a1cresult,
        {render_per_column("coalesce(@, 'Unknown_Diagnosis') AS @", DIAGNOSIS_COLUMNS)}
    ) FROM (SELECT * REPLACE ({_MISSING_MARKER_TO_NULL}) FROM {table})"""


def drop_incomplete_sql(table: str) -> str:
    """Return a query that cleans the encounters in ``table`` and drops incomplete rows."""
    return f"""
    SELECT * EXCLUDE (weight, max_glu_serum) REPLACE (
        {render_per_column("CASE @ WHEN '?' THEN 'no_diag' ELSE @ END AS @", ["diag_2", "diag_3"])},
        {render_per_column("coalesce(nullif(@, '?'), 'Unknown') AS @", ["payer_code", "medical_specialty"])},
        coalesce(nullif(a1cresult, '?'), 'None') AS a1cresult
    ) FROM {table}
    WHERE (race = '?') IS NOT TRUE AND (diag_1 = '?') IS NOT TRUE
        AND (diag_2 = '?' AND number_diagnoses > 1) IS NOT TRUE
        AND (diag_3 = '?' AND number_diagnoses > 2) IS NOT TRUE"""


FILLED_ENCOUNTERS = fill_missing_sql("encounters")
COMPLETE_ENCOUNTERS = drop_incomplete_sql("encounters")

DIAGNOSIS_GROUPS = f"""
SELECT encounter_id, {render_per_column(common.diagnosis_group("@") + " AS @_group", DIAGNOSIS_COLUMNS)}
FROM encounters"""

COMORBIDITY_COLUMNS = """
    ('Circulatory' IN (diag_1, diag_2, diag_3))::INT AS has_circulatory,
    ('Respiratory' IN (diag_1, diag_2, diag_3))::INT AS has_respiratory,
    ('Genitourinary' IN (diag_1, diag_2, diag_3))::INT AS has_kidney,
    ('Diabetes' IN (diag_1, diag_2, diag_3) AND has_circulatory + has_kidney > 0)::INT
        AS diabetes_complications"""
COMORBIDITY_FLAGS = f"""
SELECT encounter_id, {COMORBIDITY_COLUMNS}
FROM (SELECT encounter_id, {common.GROUPED_DIAGNOSES} FROM encounters)"""

CARE_CONTEXT_GROUPS = f"""
SELECT encounter_id, {common.ADMISSION_TYPE_GROUP} AS admission_type_group,
    {common.ADMISSION_SOURCE_GROUP} AS admission_source_group, {common.PAYER_GROUP} AS payer_group,
    {common.SPECIALTY_GROUP} AS specialty_group, {common.A1C_GROUP} AS a1c_group
FROM encounters {common.SPECIALTY_JOIN}"""

MEDICATION_FEATURES = f"""
SELECT encounter_id, {count_drugs("drug = 'Up'")} AS count_titrated_up,
    {count_drugs("drug = 'Down'")} AS count_titrated_down,
    {common.DOSE_CHANGED}::INT AS med_was_adjusted,
    {clipped_ratio("count_titrated_up + count_titrated_down", "num_medications")} AS adjustment_intensity,
    list_has_any({common.DRUG_LIST_EXPR}, ['Up', 'Down', 'Steady'])::INT AS any_diabetes_medication,
    (insulin IN ('Up', 'Down', 'Steady') IS TRUE)::INT AS insulin_active
FROM encounters"""

CARE_RATIOS = f"""
SELECT encounter_id, {common.INTENSITY_OF_CARE} AS intensity_of_care,
    {clipped_ratio("num_lab_procedures", "num_medications")} AS lab_med_ratio,
    {clipped_ratio("num_procedures", "number_diagnoses")} AS procedure_diversification
FROM encounters"""

_SPACELESS_CODES = render_per_column(
    "replace(coalesce(@, 'Missing'), ' ', '')", DIAGNOSIS_COLUMNS
)
INTERACTION_COLUMNS = f"""
    coalesce(medical_specialty, 'Unknown') || '_' || coalesce(age, 'Unknown')
        AS age_specialty_interaction,
    coalesce(a1cresult, 'None') || if({common.DOSE_CHANGED}, '_MedAdjusted', '_NoMedChange')
        AS a1c_med_interaction,
    array_to_string(list_sort([{_SPACELESS_CODES}]), '_') AS comorbidity_interaction"""
INTERACTIONS = f"SELECT encounter_id, {INTERACTION_COLUMNS} FROM encounters"

DIAGNOSIS_COMBINATION_EXPR = """coalesce(
    array_to_string(list_sort(list_distinct([diag_1, diag_2, diag_3])), ' + '), ''
)"""
DIAGNOSIS_COMBINATIONS = f"""
WITH combined AS (SELECT encounter_id, {DIAGNOSIS_COMBINATION_EXPR} AS combination FROM encounters),
commonest AS (
    SELECT combination FROM combined GROUP BY 1 ORDER BY count(*) DESC, combination LIMIT 20
)
SELECT encounter_id, coalesce(commonest.combination, 'Other_Combination') AS diag_combination
FROM combined LEFT JOIN commonest ON combined.combination = commonest.combination"""
