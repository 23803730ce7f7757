"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries read the input tables through views of the same names. They favour readability over
performance, and share only column lists with the Spark code that they validate.
"""

from collections.abc import Iterable

from pyspark.sql.types import StringType

from wardlight.schema import DRUG_COLUMNS, ENCOUNTER_SCHEMA

TEXT_COLUMNS = [
    field.name for field in ENCOUNTER_SCHEMA if field.dataType == StringType()
]
INTEGER_COLUMNS = [
    field.name for field in ENCOUNTER_SCHEMA if field.dataType != StringType()
]
TEXT_FEATURES = [name for name in TEXT_COLUMNS if name != "readmitted"]

LABEL_EXPR = "CASE readmitted WHEN 'NO' THEN 0 WHEN '>30' THEN 1 WHEN '<30' THEN 2 END"
COHORT_CTE = f"cohort AS (SELECT *, {LABEL_EXPR} AS label FROM encounters WHERE {LABEL_EXPR} IS NOT NULL)"
TRAIN_TEST_CTE = """both_sets AS (
    SELECT 'train' AS dataset, * FROM encounters UNION ALL SELECT 'test', * FROM holdout_encounters
)"""

DRUG_LIST_EXPR = f"[{', '.join(DRUG_COLUMNS)}]"
DOSE_CHANGED = f"list_has_any({DRUG_LIST_EXPR}, ['Up', 'Down'])"

ADMISSION_TYPE_GROUP = """CASE admission_type_id
    WHEN 1 THEN 'Emergency' WHEN 2 THEN 'Urgent' WHEN 3 THEN 'Elective'
    ELSE 'Other_Admission' END"""
ADMISSION_SOURCE_GROUP = """CASE
    WHEN admission_source_id BETWEEN 1 AND 3 THEN 'Physician_Referral'
    WHEN admission_source_id IN (4, 5, 6, 10, 18, 22, 25) THEN 'Transfer_Hospital'
    WHEN admission_source_id = 7 THEN 'Emergency_Room'
    ELSE 'Other_Source' END"""
FINE_SOURCE_GROUP = f"""CASE
    WHEN admission_source_id IN (8, 9) THEN 'Court_Law'
    WHEN admission_source_id BETWEEN 11 AND 14 THEN 'Transfer_Facility'
    ELSE {ADMISSION_SOURCE_GROUP} END"""
PAYER_GROUP = """CASE
    WHEN payer_code IS NULL OR upper(payer_code) = 'UNKNOWN' THEN 'Unknown'
    WHEN regexp_matches(upper(payer_code), 'MC|MEDICARE') THEN 'Medicare'
    WHEN regexp_matches(upper(payer_code), 'MD|MEDICAID') THEN 'Medicaid'
    WHEN regexp_matches(upper(payer_code), 'BC|BLUE|HM|COMMERCIAL|PO|UN') THEN 'Commercial'
    WHEN regexp_matches(upper(payer_code), 'SP|SELF') THEN 'Self_Pay'
    ELSE 'Other_Insurance' END"""
SPECIALTY_GROUP = "coalesce(specialty_group, 'Other_Unknown')"
SPECIALTY_JOIN = "LEFT JOIN specialty_groups USING (medical_specialty)"
A1C_GROUP = """CASE WHEN a1cresult = 'Norm' THEN 'Normal' WHEN a1cresult IN ('>7', '>8') THEN 'High'
    ELSE 'Not_Tested' END"""

PREDICTED_CLASS_EXPR = (
    "CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END"
)
SCORE_DATE = "make_timestamp(epoch_us(scored_at))::DATE"
LABELLED_PREDICTIONS_CTE = f"""judged AS (
    SELECT DISTINCT encounter_id, model, label, p0, p1, p2, {PREDICTED_CLASS_EXPR} AS predicted,
        greatest(p0, p1, p2) AS confidence, 1 - p0 AS score
    FROM predictions WHERE label + p0 + p1 + p2 IS NOT NULL
)"""


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def melt(
    table: str, columns: Iterable[str], id_columns: str = "", value: str = "@"
) -> str:
    """Build SQL that unpivots ``columns`` into rows of ``column_name``, ``value`` and ``id_columns``."""
    id_columns_sql = f", {id_columns}" if id_columns else ""
    select_template = (
        f"SELECT '@' AS column_name, {value} AS value{id_columns_sql} FROM {table}"
    )
    return render_per_column(select_template, columns, " UNION ALL ")


def clipped_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio with the denominator clipped to a minimum of 1. Nulls propagate."""
    return f"({numerator})::DOUBLE / CASE WHEN {denominator} < 1 THEN 1 ELSE {denominator} END"


INTENSITY_OF_CARE = clipped_ratio(
    "num_lab_procedures::BIGINT + num_procedures", "time_in_hospital"
)


def count_drugs(condition: str) -> str:
    """Build SQL that counts the drug columns matching ``condition``, a predicate on ``drug``."""
    return f"len(list_filter({DRUG_LIST_EXPR}, lambda drug: {condition}))::INT"


def diagnosis_group(code: str) -> str:
    """Build SQL that maps a diagnosis code to its disease category."""
    decimal_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    numeric_code = f"try_cast(trim({code}, ' ') AS DOUBLE)"
    return f"""CASE
        WHEN {code} IS NULL OR trim({code}, ' ') = 'no_diag' THEN 'None'
        WHEN regexp_matches({code}, '^[EeVv]') THEN 'External_Supplemental'
        WHEN NOT regexp_full_match({code}, '{decimal_pattern}') THEN 'Other'
        WHEN {numeric_code} BETWEEN 1 AND 139 THEN 'Infectious_Parasitic'
        WHEN {numeric_code} BETWEEN 140 AND 239 THEN 'Neoplasms'
        WHEN {numeric_code} BETWEEN 240 AND 249 THEN 'Endocrine_Metabolic_Other'
        WHEN {numeric_code} = 250 THEN 'Diabetes'
        WHEN {numeric_code} BETWEEN 251 AND 279 THEN 'Endocrine_Metabolic_Other'
        WHEN {numeric_code} BETWEEN 280 AND 289 THEN 'Blood_Diseases'
        WHEN {numeric_code} BETWEEN 290 AND 319 THEN 'Mental_Disorders'
        WHEN {numeric_code} BETWEEN 320 AND 389 THEN 'Nervous_System'
        WHEN {numeric_code} BETWEEN 390 AND 459 THEN 'Circulatory'
        WHEN {numeric_code} BETWEEN 460 AND 519 THEN 'Respiratory'
        WHEN {numeric_code} BETWEEN 580 AND 629 THEN 'Genitourinary'
        WHEN {numeric_code} BETWEEN 800 AND 999 THEN 'Injury_Poisoning'
        ELSE 'Other' END"""


GROUPED_DIAGNOSES = render_per_column(
    f"{diagnosis_group('@')} AS @", ["diag_1", "diag_2", "diag_3"]
)


def class_scores(table: str, group_by: str) -> str:
    """Build SQL for precision, recall and F1 per group and class seen as a label or prediction."""
    return f"""
    SELECT {group_by}, class, sum(is_true) AS support, sum(is_said) AS said, sum(is_hit) AS hits,
        coalesce(hits / nullif(said, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score
    FROM (
        SELECT {group_by}, label AS class, 1 AS is_true, 0 AS is_said, (label = predicted)::INT AS is_hit
        FROM {table}
        UNION ALL SELECT {group_by}, predicted, 0, 1, 0 FROM {table}
    ) GROUP BY {group_by}, class"""


def group_metrics(table: str, group_by: str) -> str:
    """Build SQL for classification metrics per group."""
    return f"""
    SELECT {group_by}, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
        avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro,
        avg(f1_score) AS f1_macro,
        sum(precision_score * support) / sum(support) AS precision_weighted,
        coalesce(max(recall_score) FILTER (class = 0), 0) AS recall_no,
        coalesce(max(recall_score) FILTER (class = 1), 0) AS recall_gt30,
        coalesce(max(recall_score) FILTER (class = 2), 0) AS recall_lt30,
        coalesce(max(precision_score) FILTER (class = 2), 0) AS precision_lt30,
        coalesce(max(said) FILTER (class = 2), 0) / sum(support) AS alert_rate
    FROM ({class_scores(table, group_by)}) GROUP BY {group_by}"""


def ranking_order_by(prefix: str = "") -> str:
    """Build the ORDER BY keys that rank models and rules, rounded to ignore floating-point noise."""
    metrics = ["recall_lt30", "precision_macro", "f1_macro", "accuracy"]
    return render_per_column(f"round({prefix}@, 12) DESC NULLS LAST", metrics)
