"""DuckDB SQL queries for the model evaluation tables."""

from wardlight.plans.common_sql import (
    LABELLED_PREDICTIONS_CTE,
    ranking_order_by,
    class_scores,
    render_per_column,
    group_metrics,
    melt,
)

_SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]

CLASSIFICATION_REPORT = f"""
WITH {LABELLED_PREDICTIONS_CTE}, scores AS ({class_scores("judged", "model")})
SELECT * REPLACE (support::BIGINT AS support) FROM (
    SELECT model, class::VARCHAR AS class_name, {render_per_column("@", _SCORE_COLUMNS)}, support FROM scores
    UNION ALL SELECT model, 'macro avg', {render_per_column("avg(@)", _SCORE_COLUMNS)}, sum(support)
    FROM scores GROUP BY model
    UNION ALL SELECT model, 'weighted avg', {render_per_column("sum(@ * support) / sum(support)", _SCORE_COLUMNS)},
        sum(support)
    FROM scores GROUP BY model
) JOIN (
    SELECT model, avg((label = predicted)::INT) AS accuracy FROM judged GROUP BY model
) USING (model)"""

CONFUSION_MATRIX = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, (cell // 3)::INT AS label, (cell % 3)::INT AS predicted,
    count(*) FILTER (cell = own_cell) AS n
FROM (SELECT model, 3 * label + predicted AS own_cell, unnest(range(9)) AS cell FROM judged)
GROUP BY model, cell"""

_MID_RANK = """rank() OVER (PARTITION BY model ORDER BY p@)
    + (count(*) OVER (PARTITION BY model, p@) - 1) / 2 AS rank_@"""
_RANK_SUM_AUC = """(avg(rank_@) FILTER (label = @) - (count(*) FILTER (label = @) + 1) / 2)
    / nullif(count(*) FILTER (label != @), 0) AS auc_@"""
CLASS_AUCS = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, count(*) AS n, {render_per_column(_RANK_SUM_AUC, "012")}, (auc_0 + auc_1 + auc_2) / 3 AS auc_macro
FROM (SELECT model, label, {render_per_column(_MID_RANK, "012")} FROM judged) GROUP BY model"""

ROC_CURVES = f"""
WITH {LABELLED_PREDICTIONS_CTE}, scores AS (
    SELECT model, 'p1' AS score_name, p1 AS threshold, label FROM judged
    UNION ALL SELECT model, 'readmission', score, label FROM judged
), points AS (
    SELECT DISTINCT model, score_name, dense_rank() OVER falling AS point_no, threshold,
        sum((label = 0)::INT) OVER falling / nullif(sum((label = 0)::INT) OVER curve, 0) AS fpr,
        sum((label > 0)::INT) OVER falling / nullif(sum((label > 0)::INT) OVER curve, 0) AS tpr
    FROM scores
    WINDOW curve AS (PARTITION BY model, score_name), falling AS (curve ORDER BY threshold DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS area
    FROM points WHERE fpr + tpr IS NOT NULL
    WINDOW along AS (PARTITION BY model, score_name ORDER BY point_no)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY model, score_name) AS auc FROM strips"""

PRECISION_RECALL_CURVES = f"""
WITH {LABELLED_PREDICTIONS_CTE}, points AS (
    SELECT model, label, dense_rank() OVER falling AS point_no, score AS threshold,
        avg((label > 0)::INT) OVER falling AS precision_score,
        sum((label > 0)::INT) OVER falling / nullif(sum((label > 0)::INT) OVER curve, 0)
            AS recall_score
    FROM judged WINDOW curve AS (PARTITION BY model), falling AS (curve ORDER BY score DESC)
)
SELECT DISTINCT * EXCLUDE (label) FROM points JOIN (
    SELECT model, avg(precision_score) AS average_precision FROM points WHERE label > 0 GROUP BY 1
) USING (model)"""

_CV_METRICS = [
    "recall_lt30",
    "precision_macro",
    "precision_weighted",
    "recall_macro",
    "f1_macro",
]
_FOLD_MEANS = f"""
    SELECT model, count(*)::INT AS n_folds, {render_per_column("avg(@) AS cv_@", _CV_METRICS)},
        stddev_pop(f1_macro) AS cv_f1_macro_std, avg(accuracy) AS cv_accuracy
    FROM ({group_metrics("fold_predictions", "model, fold")}) GROUP BY model"""

CV_RANKING = f"""
SELECT *, (row_number() OVER (ORDER BY {ranking_order_by("cv_")}, model))::INT AS cv_rank,
    cv_rank = 1 AS is_best
FROM ({_FOLD_MEANS})"""

_UNPIVOTED_METRICS = melt(
    "means", [f"cv_{name}" for name in [*_CV_METRICS, "accuracy"]], "model"
)
TUNING_GAINS = f"""
WITH means AS ({_FOLD_MEANS}), figures AS ({_UNPIVOTED_METRICS})
SELECT plain.model, plain.column_name AS metric, plain.value AS untuned, better.value AS tuned,
    tuned - untuned AS gain
FROM figures AS plain JOIN figures AS better
    ON better.model = plain.model || '_tuned' AND better.column_name = plain.column_name"""

_TEST_METRICS = "accuracy precision_macro recall_macro f1_macro recall_no recall_gt30 recall_lt30".split()
MODEL_COMPARISON = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, cv_f1_macro, {render_per_column("@ AS test_@", _TEST_METRICS)},
    if(n > 0, row_number() OVER (ORDER BY {ranking_order_by()}, model), NULL)::INT AS test_rank
FROM ({_FOLD_MEANS}) LEFT JOIN ({group_metrics("judged", "model")}) USING (model)"""

BINARY_METRICS = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, count(*) FILTER (score >= 0.5 AND label > 0) AS tp,
    count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (score < 0.5 AND label > 0) AS fn,
    count(*) FILTER (score < 0.5 AND label = 0) AS tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS binary_f1,
    avg(pow(score - (label > 0)::INT, 2)) AS brier_score, any_value(f1_macro) AS f1_macro
FROM judged JOIN ({group_metrics("judged", "model")}) USING (model) GROUP BY model"""

CALIBRATION_BINS = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, len([k FOR k IN range(1, 10) IF k * 0.1::DOUBLE < score])::INT AS bin_no,
    count(*) AS n, avg(score) AS mean_score, avg((label > 0)::INT) AS positive_share
FROM judged GROUP BY 1, 2"""

DIAGNOSTICS = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT model, count(*) AS total_rows, count(*) FILTER (label != predicted) AS total_errors,
    total_errors / total_rows AS error_rate,
    avg(confidence) FILTER (label = predicted) AS confidence_correct,
    avg(confidence) FILTER (label != predicted) AS confidence_error,
    count(*) FILTER (confidence < 0.6) AS low_confidence_rows,
    count(*) FILTER (confidence >= 0.8) AS auto_rows,
    count(*) FILTER (confidence < 0.8) AS review_rows, calibration_error,
    CASE WHEN calibration_error < 0.05 THEN 'well' WHEN calibration_error < 0.1 THEN 'reasonable'
        ELSE 'poor' END AS calibration_rating
FROM judged JOIN (
    SELECT model, avg(abs(positive_share - mean_score)) AS calibration_error
    FROM ({CALIBRATION_BINS}) GROUP BY model
) USING (model) GROUP BY model, calibration_error"""
