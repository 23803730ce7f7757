"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from wardlight.plans.common_sql import (
    TRAIN_TEST_CTE,
    LABEL_EXPR,
    PREDICTED_CLASS_EXPR,
    SCORE_DATE,
    melt,
)
from wardlight.plans.ingestion_sql import LATEST_ENCOUNTERS
from wardlight.plans.preprocessing_sql import RAW_SUPPORT_CTE
from wardlight.plans.scoring_sql import SCORED_CTES
from wardlight.schema import ENCOUNTER_COLUMNS

CURRENT_ENCOUNTERS = LATEST_ENCOUNTERS

DISCHARGE_SCORES = f"""
WITH {SCORED_CTES}
SELECT encounter_id, predicted, greatest(p0, p1, p2) AS confidence, p2, predicted = 2 AS is_alert,
    if(confidence >= 0.8, 'auto', 'review') AS route
FROM scored"""

QUALITY_COUNTERS = f"""
WITH gated AS (
    SELECT *, CASE WHEN readmitted IS NULL THEN 'missing' WHEN {LABEL_EXPR} IS NULL THEN 'invalid'
        ELSE readmitted END AS outcome
    FROM encounters
)
SELECT outcome, column_name, count(*) AS n, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '?') AS marker_count,
    100 * (null_count + marker_count) / n AS missing_pct
FROM ({melt("gated", ENCOUNTER_COLUMNS[:-1], "outcome", "@::VARCHAR")}) GROUP BY 1, 2"""

CATEGORY_COUNTS = f"""
WITH {TRAIN_TEST_CTE}, {RAW_SUPPORT_CTE}
SELECT column_name AS feature, category, count(*) FILTER (dataset = 'test') AS n,
    count(*) FILTER (train_rows IS NULL) AS unseen_rows,
    count(*) FILTER (dataset = 'train') / (SELECT greatest(count(*), 1) FROM encounters)
        AS train_share
FROM mapped GROUP BY 1, 2 HAVING n > 0"""

DAILY_METRICS = f"""
SELECT model, score_date, count(*) AS n, count(*) FILTER (NOT scored) AS failed_rows,
    count(*) FILTER (scored AND predicted = 2) AS alerts,
    count(*) FILTER (scored AND greatest(p0, p1, p2) >= 0.8) AS auto_rows,
    count(label) FILTER (scored) AS labelled_rows,
    avg((label = predicted)::INT) FILTER (scored) AS accuracy,
    avg((predicted = 2)::INT) FILTER (scored AND label = 2) AS recall_lt30
FROM (
    SELECT DISTINCT *, {SCORE_DATE} AS score_date, {PREDICTED_CLASS_EXPR} AS predicted,
        p0 + p1 + p2 IS NOT NULL AS scored
    FROM predictions
) GROUP BY 1, 2"""
