"""DuckDB SQL queries for the outputs of the two feature pipelines."""

from wardlight.plans import common_sql as common
from wardlight.plans import features_sql
from wardlight.plans.associations_sql import independence_tests
from wardlight.plans.common_sql import melt
from wardlight.plans.preprocessing_sql import category_support_ctes
from wardlight.schema import CODE_COLUMNS, COUNT_COLUMNS

_LABELLED_CTE = f"""{common.TRAIN_TEST_CTE}, labelled AS (
    SELECT *, {common.LABEL_EXPR} AS label FROM both_sets WHERE label IS NOT NULL
)"""
_ENCODED_COLUMNS = [
    name for name in common.TEXT_FEATURES if name not in ("weight", "max_glu_serum")
] + ["age_band"]

ENCODED_FEATURES = f"""
WITH {_LABELLED_CTE},
filled AS (SELECT *, trim(age, ' ') AS age_band FROM ({features_sql.fill_missing_sql("labelled")})),
cells AS ({melt("filled", _ENCODED_COLUMNS, "dataset, encounter_id", "coalesce(@, 'nan')")}),
active AS (
    SELECT dataset, encounter_id, list_sort(list(column_name || '_' || value)) AS names
    FROM cells SEMI JOIN (FROM cells WHERE dataset = 'train') USING (column_name, value)
    GROUP BY dataset, encounter_id
)
SELECT dataset, encounter_id, label, (label > 0)::INT AS label_binary,
    coalesce(names, []) AS active_categories,
    ({common.count_drugs("trim(drug, ' ') IN ('Up', 'Down')")} > 0)::INT AS med_was_adjusted,
    list_sum([0, number_outpatient, number_emergency, number_inpatient])::BIGINT AS num_prev_visits,
    {common.INTENSITY_OF_CARE} AS intensity_of_care,
    {common.clipped_ratio("num_lab_procedures", "num_medications")} AS lab_med_ratio,
    (a1cresult IN ('>7', '>8'))::INT AS is_a1c_high
FROM filled LEFT JOIN active USING (dataset, encounter_id)"""

_NULLABLE_COLUMNS = [
    *COUNT_COLUMNS,
    *CODE_COLUMNS,
    "intensity_of_care",
    "lab_med_ratio",
]

FEATURE_GATES = f"""
WITH encoded AS ({ENCODED_FEATURES}), {common.TRAIN_TEST_CTE}, gaps AS (
    SELECT dataset, list_distinct([{common.render_per_column("if(@ IS NULL, '@', NULL)", _NULLABLE_COLUMNS)}]) AS names
    FROM encoded JOIN both_sets USING (dataset, encounter_id)
), indicators AS (SELECT DISTINCT unnest(active_categories) FROM encoded WHERE dataset = 'train')
SELECT dataset, count(*) AS n, (SELECT count(*) + 16 FROM indicators) AS total_columns,
    (SELECT count(*) FROM indicators) AS indicator_columns, 16::BIGINT AS other_columns,
    sum(len(names))::BIGINT AS null_cells, count(*) FILTER (len(names) > 0) AS rows_with_nulls,
    list_sort(list_distinct(flatten(list(names)))) AS null_columns, null_cells = 0 AS passed
FROM gaps GROUP BY dataset"""

_COLUMNS_WITHOUT_RULES = """race gender age admission_type_id admission_source_id payer_code medical_specialty
    diag_1 diag_2 diag_3 a1cresult med_change diabetesmed payer_group a1c_med_interaction""".split()
_SUPPORT_RULES = [
    ("age_specialty_interaction", 30, 140, "AgeSpecialty_Other"),
    ("comorbidity_interaction", 25, 180, "Comorbidity_Other"),
    ("diag_combination", 25, 50, "DiagCombo_Other"),
]
_TRAIN_CELLS = f"""{melt("train", _COLUMNS_WITHOUT_RULES, "label")} UNION ALL
    SELECT column_name, category, label FROM donated JOIN train USING (dataset, encounter_id)"""

SELECTION_REPORT = f"""
WITH {_LABELLED_CTE}, grouped AS (
    SELECT * REPLACE (
            {common.GROUPED_DIAGNOSES}, {common.ADMISSION_TYPE_GROUP} AS admission_type_id,
            {common.ADMISSION_SOURCE_GROUP} AS admission_source_id,
            {common.SPECIALTY_GROUP} AS medical_specialty, {common.A1C_GROUP} AS a1cresult
        ),
        {common.PAYER_GROUP} AS payer_group
    FROM ({features_sql.drop_incomplete_sql("labelled")}) {common.SPECIALTY_JOIN}
), crossed AS (
    SELECT *, {features_sql.INTERACTION_COLUMNS}, {features_sql.DIAGNOSIS_COMBINATION_EXPR} AS combination,
        count(*) OVER (PARTITION BY dataset, combination) AS frequency
    FROM grouped
), combined AS (
    SELECT *, if(
        dense_rank() OVER (PARTITION BY dataset ORDER BY frequency DESC, combination) <= 40,
        combination, 'Other_Combination'
    ) AS diag_combination
    FROM crossed
), train AS (FROM combined WHERE dataset = 'train'), {category_support_ctes("combined", _SUPPORT_RULES)}
SELECT feature, n, n_categories, chi2, dof, cramers_v, passes AS is_kept
FROM ({independence_tests(_TRAIN_CELLS)})"""
