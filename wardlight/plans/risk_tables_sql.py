"""DuckDB reference queries for the outcome rate tables."""

from wardlight.plans import common_sql as common
from wardlight.plans.common_sql import COHORT_CTE, melt
from wardlight.schema import DIAGNOSIS_COLUMNS, DRUG_COLUMNS

_RATE_AGGS = """count(*) AS n, 100 * avg((label = 0)::INT) AS pct_no,
    100 * avg((label = 1)::INT) AS pct_gt30, 100 * avg((label = 2)::INT) AS pct_lt30"""
_RISK_AGGS = "count(*) AS n, count(*) FILTER (label > 0) / count(*) AS risk_rate"
_GROUPED_DIAGNOSES_CTE = (
    f"grouped AS (SELECT label, {common.GROUPED_DIAGNOSES} FROM cohort)"
)

RATES_BY_DEMOGRAPHICS = f"""
WITH {COHORT_CTE}
SELECT column_name AS attribute, value AS category, {_RATE_AGGS}
FROM ({melt("cohort", ["race", "gender", "age"], "label")}) WHERE value IS NOT NULL GROUP BY 1, 2"""

RATES_BY_DIAGNOSIS = f"""
WITH {COHORT_CTE}, {_GROUPED_DIAGNOSES_CTE}
SELECT * REPLACE ({common.render_per_column("nullif(@, 0) AS @", ["pct_no", "pct_gt30", "pct_lt30"])}) FROM (
    SELECT column_name AS diag_column, value AS diagnosis_group, {_RATE_AGGS}
    FROM ({melt("grouped", DIAGNOSIS_COLUMNS, "label")}) GROUP BY 1, 2
)"""

RATES_BY_CARE_CONTEXT = f"""
WITH {COHORT_CTE}, grouped AS (
    SELECT label, {common.PAYER_GROUP} AS payer, {common.FINE_SOURCE_GROUP} AS admission_source,
        {common.SPECIALTY_GROUP} AS specialty,
        if({common.DOSE_CHANGED}, 'Yes', 'No') AS med_adjusted
    FROM cohort {common.SPECIALTY_JOIN}
)
SELECT column_name AS attribute, value AS category, {_RATE_AGGS}
FROM ({melt("grouped", ["payer", "admission_source", "specialty", "med_adjusted"], "label")})
GROUP BY 1, 2"""

RATES_BY_A1C_RESULT = f"""
WITH {COHORT_CTE}
SELECT coalesce(a1cresult, 'Missing') AS a1c_result, readmitted, count(*) AS n,
    (sum(n) OVER (PARTITION BY a1c_result))::BIGINT AS result_total,
    100 * n / result_total AS percentage
FROM cohort GROUP BY 1, 2"""

RATES_BY_MEDICATION = f"""
WITH {COHORT_CTE}
SELECT column_name AS medication, {_RATE_AGGS},
    (row_number() OVER (ORDER BY round(pct_lt30, 12) DESC, medication))::INT AS risk_rank
FROM ({melt("cohort", DRUG_COLUMNS, "label")})
WHERE trim(value, ' ') IS DISTINCT FROM 'No' GROUP BY 1"""

RISK_EXTREMES = f"""
WITH {COHORT_CTE}, ranked AS (
    SELECT interaction,
        (row_number() OVER (ORDER BY risk_rate DESC, interaction))::INT AS risk_rank,
        n, risk_rate
    FROM (
        SELECT {common.SPECIALTY_GROUP} || '_' || coalesce(age, 'Unknown') AS interaction, {_RISK_AGGS}
        FROM cohort {common.SPECIALTY_JOIN} GROUP BY 1 HAVING n >= 50
    )
)
(SELECT 'highest' AS side, * FROM ranked ORDER BY risk_rank LIMIT 15)
UNION ALL (SELECT 'lowest', * FROM ranked ORDER BY risk_rank DESC LIMIT 15)"""

RISK_BY_A1C_AND_DOSE_CHANGE = f"""
WITH {COHORT_CTE}
SELECT {common.A1C_GROUP} AS a1c_group,
    if({common.DOSE_CHANGED}, 'Adjusted (Up/Down)', 'No Change/Steady') AS medication_action,
    {_RISK_AGGS}
FROM cohort GROUP BY 1, 2"""

RISK_BY_DIAGNOSIS_TRIAD = f"""
WITH {COHORT_CTE}, {_GROUPED_DIAGNOSES_CTE}
SELECT array_to_string(list_sort([diag_1, diag_2, diag_3]), ' + ') AS triad, {_RISK_AGGS},
    (row_number() OVER (ORDER BY risk_rate DESC, triad))::INT AS risk_rank
FROM grouped GROUP BY 1 HAVING n >= 100"""
