"""DuckDB SQL queries for the monitoring and triage tables."""

from wardlight.plans.common_sql import (
    LABELLED_PREDICTIONS_CTE,
    PREDICTED_CLASS_EXPR,
    SCORE_DATE,
    ranking_order_by,
    group_metrics,
    melt,
)
from wardlight.plans.scoring_sql import build_term_values_sql

PREDICTION_ROUTES = f"""
SELECT DISTINCT encounter_id, model, if(scored, {PREDICTED_CLASS_EXPR}, NULL) AS predicted,
    if(scored, greatest(p0, p1, p2), NULL) AS confidence,
    if(scored, 1 - p0, NULL) AS readmission_score, if(confidence >= 0.8, 'auto', 'review') AS route
FROM (SELECT *, p0 + p1 + p2 IS NOT NULL AS scored FROM predictions)"""

CONFIDENCE_SWEEP = f"""
WITH {LABELLED_PREDICTIONS_CTE}, swept AS (
    SELECT *, confidence >= threshold_pct / 100 AS auto, (label = predicted)::INT AS hit
    FROM (SELECT *, unnest([60, 70, 80, 90]) AS threshold_pct FROM judged)
)
SELECT model, threshold_pct, count(*) FILTER (auto) AS auto_rows,
    count(*) FILTER (NOT auto) AS review_rows, avg(auto::INT) AS auto_share,
    avg(hit) FILTER (auto) AS auto_accuracy, avg(hit) FILTER (NOT auto) AS review_accuracy
FROM swept GROUP BY 1, 2"""

DECISION_RULES = f"""
WITH {LABELLED_PREDICTIONS_CTE}, decided AS (
    SELECT model, 'promote_lt30' AS strategy, t2_pct, margin_pct, label,
        if(p2 >= t2_pct / 100 OR p2 >= greatest(p0, p1) + margin_pct / 100, 2, predicted)
            AS predicted
    FROM (
        SELECT *, unnest([0, -2, -5, -10]) AS margin_pct
        FROM (SELECT *, unnest(range(20, 71, 5))::INT AS t2_pct FROM judged)
    )
    UNION ALL SELECT model, 'argmax_default', NULL, NULL, label, predicted FROM judged
)
SELECT model, strategy, t2_pct, margin_pct, recall_lt30, precision_macro, f1_macro, accuracy,
    (rank() OVER (PARTITION BY model ORDER BY {ranking_order_by()}))::INT AS rule_rank
FROM ({group_metrics("decided", "model, strategy, t2_pct, margin_pct")})"""

ALERT_LIFT = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, count(*) AS n, count(*) FILTER (label = 2) AS cases,
    count(*) FILTER (predicted = 2) AS alerts,
    count(*) FILTER (label = 2 AND predicted = 2) AS hits, alerts * cases / n AS random_hits,
    hits / nullif(random_hits, 0) AS lift, hits - random_hits AS extra_hits
FROM judged GROUP BY model"""

DAILY_WORKLIST = f"""
SELECT model, score_date, encounter_id,
    row_number() OVER (daily ORDER BY p2 DESC, encounter_id) AS priority, p2
FROM (
    SELECT DISTINCT model, {SCORE_DATE} AS score_date, encounter_id, p2
    FROM predictions WHERE p2 IS NOT NULL
)
WINDOW daily AS (PARTITION BY model, score_date)
QUALIFY priority <= ceil(count(*) OVER daily / 10)"""

REPRESENTATIVE_CASES = f"""
WITH {LABELLED_PREDICTIONS_CTE}, picks AS (
    (SELECT DISTINCT ON (model) *, 1 AS turn FROM judged WHERE label = predicted
        ORDER BY model, confidence DESC, encounter_id)
    UNION ALL (SELECT DISTINCT ON (model) *, 2 FROM judged ORDER BY model, confidence, encounter_id)
    UNION ALL (SELECT DISTINCT ON (model) *, 3 FROM judged WHERE label != predicted
        ORDER BY model, confidence DESC, encounter_id)
    UNION ALL SELECT *, 4 FROM judged
)
SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY min(turn), confidence DESC, encounter_id))::INT
        AS pick_no,
    ['confident_correct', 'least_confident', 'confident_error', 'filler'][min(turn)] AS reason,
    encounter_id, label, predicted, confidence
FROM picks GROUP BY model, encounter_id, label, predicted, confidence QUALIFY pick_no <= 3"""

_SUBGROUPS = melt(
    "judged JOIN holdout_encounters USING (encounter_id)",
    ["race", "age", "payer_code"],
    "model, label, predicted",
    "coalesce(nullif(@, '?'), 'Unknown')",
)
SUBGROUP_METRICS = f"""
WITH {LABELLED_PREDICTIONS_CTE}, subgroups AS ({_SUBGROUPS})
SELECT model, column_name AS attribute, value AS category, n, accuracy, alert_rate, recall_lt30,
    precision_lt30, f1_macro
FROM ({group_metrics("subgroups", "model, column_name, value")})"""

OVERLAP_METRICS = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, CASE
        WHEN encounter_id IN (SELECT encounter_id FROM encounters) THEN 'same_encounter'
        WHEN patient_nbr IN (SELECT patient_nbr FROM encounters) THEN 'same_patient'
        ELSE 'new_patient' END AS overlap_kind,
    count(*) AS n, count(DISTINCT patient_nbr) AS n_patients,
    avg((label = predicted)::INT) AS accuracy,
    coalesce(avg((predicted = 2)::INT) FILTER (label = 2), 0) AS recall_lt30
FROM judged JOIN holdout_encounters USING (encounter_id) GROUP BY 1, 2"""

ERROR_FEATURE_GAPS = f"""
WITH {LABELLED_PREDICTIONS_CTE}, strongest AS (
    SELECT term FROM model_weights WHERE column_name IS NOT NULL
    ORDER BY (abs(w0) + abs(w1) + abs(w2)) / 3 DESC, term LIMIT 5
)
SELECT model, term, avg(raw) FILTER (label = predicted) AS correct_mean,
    avg(raw) FILTER (label != predicted) AS error_mean,
    abs(correct_mean - error_mean) AS absolute_gap
FROM ({build_term_values_sql("holdout_encounters")})
JOIN strongest USING (term) JOIN judged USING (encounter_id) GROUP BY 1, 2"""
