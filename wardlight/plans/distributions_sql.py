"""DuckDB reference queries for the distribution jobs."""

from wardlight.plans.common_sql import COHORT_CTE, INTENSITY_OF_CARE, count_drugs, melt
from wardlight.schema import COUNT_COLUMNS

_COUNTS_CTE = f"""counts AS (
    SELECT column_name AS feature, readmitted, value::DOUBLE AS value
    FROM ({melt("cohort", COUNT_COLUMNS, "readmitted")}) WHERE value IS NOT NULL
)"""

HISTOGRAMS = f"""
WITH cells AS (
    SELECT column_name AS feature, value, min(value) OVER by_column AS lo,
        max(value) OVER by_column AS hi
    FROM ({melt("encounters", COUNT_COLUMNS, value="@::BIGINT")}) WHERE value IS NOT NULL
    WINDOW by_column AS (PARTITION BY column_name)
)
SELECT feature, bin::INT AS bin_no, lo + bin * (hi - lo) / 20 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
    count(*) FILTER (bin = least(20 * (value - lo) // greatest(hi - lo, 1), 19)) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM cells) GROUP BY feature, bin, lo, hi"""

CLASS_DENSITIES = f"""
WITH {COHORT_CTE}, {_COUNTS_CTE}, shapes AS (
    SELECT feature, readmitted, stddev_samp(value) * pow(count(*), -0.2) AS h,
        min(value) - 3 * h AS lo, max(value) + 3 * h AS hi
    FROM counts GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
), curves AS (
    SELECT feature, readmitted, point_no, x,
        avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN counts USING (feature, readmitted) GROUP BY 1, 2, 3, 4
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""


def _box_stats_sql(table: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, count(*) AS n, q1, q2, q3, min(value) FILTER (inside) AS whisker_low,
        max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers,
        1.57 * (q3 - q1) / sqrt(n) AS notch
    FROM (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {table} JOIN (
            SELECT {group_by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
                quantile_cont(value, 0.75) AS q3
            FROM {table} GROUP BY {group_by}
        ) USING ({group_by})
    ) GROUP BY {group_by}, q1, q2, q3"""


COUNT_BOX_STATS = f"WITH {COHORT_CTE}, {_COUNTS_CTE} {_box_stats_sql('counts', 'feature, readmitted')}"

CARE_INTENSITY_BOX_STATS = f"""
WITH {COHORT_CTE}, intensities AS (
    SELECT admission_type_id, readmitted, {INTENSITY_OF_CARE} AS value
    FROM cohort WHERE value IS NOT NULL
) {_box_stats_sql("intensities", "admission_type_id, readmitted")}"""

_DOSE_CHANGE_COUNT = " + ".join(
    count_drugs(f"contains(drug, '{direction}')") for direction in ("Up", "Down")
)
DOSE_CHANGE_BOX_STATS = f"""
WITH {COHORT_CTE}, ratios AS (
    SELECT readmitted, ({_DOSE_CHANGE_COUNT}) / nullif(num_medications, 0) AS value
    FROM cohort WHERE value IS NOT NULL
) {_box_stats_sql("ratios", "readmitted")}"""

LAB_MEDICATION_GRID = """
SELECT num_medications, num_lab_procedures, count(*) AS n, avg(time_in_hospital) AS mean_days,
    num_lab_procedures / greatest(num_medications, 1) AS lab_med_ratio,
    (SELECT avg(num_lab_procedures) FROM encounters) AS mean_lab_procedures
FROM encounters WHERE num_medications IS NOT NULL AND num_lab_procedures IS NOT NULL
GROUP BY 1, 2"""

TITRATION_INTERVALS = f"""
WITH {COHORT_CTE}, measured AS (
    SELECT readmitted, direction, {count_drugs("contains(drug, direction)")} AS changes
    FROM (SELECT *, unnest(['Up', 'Down']) AS direction FROM cohort)
)
SELECT readmitted, direction, count(*) AS n, avg(changes) AS mean_count,
    mean_count - 1.96 * coalesce(stddev_samp(changes), 0) / sqrt(n) AS ci_low,
    mean_count + 1.96 * coalesce(stddev_samp(changes), 0) / sqrt(n) AS ci_high
FROM measured GROUP BY 1, 2"""
