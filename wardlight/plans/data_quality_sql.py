"""DuckDB reference queries for the data quality jobs."""

from wardlight.plans.common_sql import (
    TRAIN_TEST_CTE,
    LABEL_EXPR,
    TEXT_COLUMNS,
    render_per_column,
    melt,
)
from wardlight.schema import COUNT_COLUMNS, ENCOUNTER_COLUMNS, ID_COLUMNS

OVERLAPPING_IDS = render_per_column(
    """SELECT '@' AS id_column, @ AS id_value, train_rows, test_rows
    FROM (SELECT @, count(*) AS train_rows FROM encounters GROUP BY @)
    JOIN (SELECT @, count(*) AS test_rows FROM holdout_encounters GROUP BY @) USING (@)""",
    ID_COLUMNS,
    " UNION ALL ",
)

_DATASET_GATES = f"""
    SELECT 'unexpected_labels' AS gate, '#' AS subject, count(readmitted) AS violations
    FROM both_sets WHERE dataset = '#' AND {LABEL_EXPR} IS NULL
    UNION ALL SELECT 'unmapped_labels', '#', count(*)
    FROM both_sets WHERE dataset = '#' AND {LABEL_EXPR} IS NULL
    UNION ALL SELECT 'null_cells', '#',
        coalesce(sum({render_per_column("(@ IS NULL)::INT", ENCOUNTER_COLUMNS, " + ")}), 0)::BIGINT
    FROM both_sets WHERE dataset = '#'"""
_OVERLAP_GATE = """SELECT 'id_overlap', '@', count(*)
    FROM (SELECT @ FROM encounters INTERSECT SELECT @ FROM holdout_encounters)"""
GATE_VIOLATIONS = f"""
WITH {TRAIN_TEST_CTE}
SELECT *, violations = 0 AS passed FROM (
    {_DATASET_GATES.replace("#", "train")} UNION ALL {_DATASET_GATES.replace("#", "test")}
    UNION ALL {render_per_column(_OVERLAP_GATE, ID_COLUMNS, " UNION ALL ")}
)"""

CLASS_BALANCE = f"""
WITH {TRAIN_TEST_CTE}
SELECT dataset, readmitted, count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY dataset) AS percentage,
    20 * n < sum(n) OVER (PARTITION BY dataset) AS is_small
FROM both_sets GROUP BY dataset, readmitted"""

COLUMN_PROFILE = render_per_column(
    f"""SELECT '@' AS column_name, '@' IN {tuple(TEXT_COLUMNS)} AS is_text,
        count(@) AS non_null_count,
        count(*) FILTER (@ IS NULL OR @::VARCHAR = '?') AS missing_count,
        100 * missing_count / nullif(count(*), 0) AS missing_pct,
        count(DISTINCT [@]) AS n_unique,
        CASE WHEN is_text THEN count(DISTINCT @) END AS n_categories
    FROM encounters""",
    ENCOUNTER_COLUMNS,
    " UNION ALL ",
)

MISSING_DIAGNOSES = """
SELECT *, total_missing - justified_missing AS unjustified_missing FROM (
    SELECT 'diag_1' AS diag_column, count(*) AS total_missing, 0 AS justified_missing
    FROM encounters WHERE diag_1 = '?'
    UNION ALL SELECT 'diag_2', count(*), count(*) FILTER (number_diagnoses = 1)
    FROM encounters WHERE diag_2 = '?'
    UNION ALL SELECT 'diag_3', count(*), count(*) FILTER (number_diagnoses <= 2)
    FROM encounters WHERE diag_3 = '?'
)"""

IQR_OUTLIERS = f"""
WITH cells AS ({melt("encounters", ["patient_nbr", *COUNT_COLUMNS])}),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM cells GROUP BY column_name
)
SELECT fences.*, count(*) FILTER (value < lower_bound OR value > upper_bound) AS outlier_count,
    100 * outlier_count / count(*) AS outlier_pct
FROM cells JOIN fences USING (column_name)
GROUP BY fences.column_name, q1, q3, lower_bound, upper_bound"""

_RARE_VALUES_SUBQUERY = f"""
    SELECT column_name, value, count(*) AS n, sum(n) OVER by_column AS filled,
        count(*) OVER by_column AS n_categories
    FROM ({melt("encounters", TEXT_COLUMNS)}) WHERE value IS NOT NULL GROUP BY column_name, value
    WINDOW by_column AS (PARTITION BY column_name) QUALIFY 100 * n < filled"""

RARE_CATEGORIES = f"""
SELECT column_name, n_categories, count(*) AS n_rare,
    list(value ORDER BY n DESC, value) AS rare_values, 100 * sum(n / filled) AS rare_pct
FROM ({_RARE_VALUES_SUBQUERY}) GROUP BY column_name, n_categories"""

RARE_VALUES = f"SELECT column_name, value, n, 100 * n / filled AS pct FROM ({_RARE_VALUES_SUBQUERY})"
