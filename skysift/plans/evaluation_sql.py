"""DuckDB reference queries for the evaluation jobs."""

from skysift.plans.shared_sql import SCALED_FEATURES_LONG
from skysift.schemas import CLASSES

_CLASS_NAMES = list(CLASSES)

_SCORES = f"""
SELECT DISTINCT score_id, model_name, objid, y_true,
       CASE WHEN probs[1] >= greatest(probs[2], probs[3]) THEN 'Elliptical'
            WHEN probs[2] >= probs[3] THEN 'Irregular'
            ELSE 'Spiral' END AS y_pred,
       list_max(probs) AS p_predicted, probs[list_position({_CLASS_NAMES}, y_true)] AS p_true
FROM model_scores
WHERE y_true IN {CLASSES} AND len(probs) = 3
  AND isfinite(probs[1]) AND isfinite(probs[2]) AND isfinite(probs[3])
"""

CONFUSION_COUNTS = f"""
SELECT model_name, y_true, y_pred, count(*) AS n_rows FROM ({_SCORES}) GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT model_name, y_true, y_pred, coalesce(c.n_rows, 0) AS n_rows,
       max(c.n_rows) OVER () AS scale_max
FROM (
    SELECT *, unnest({_CLASS_NAMES}) AS y_pred
    FROM (SELECT DISTINCT model_name, unnest({_CLASS_NAMES}) AS y_true FROM ({_SCORES}))
)
LEFT JOIN ({CONFUSION_COUNTS}) c USING (model_name, y_true, y_pred)
"""

COMPLETENESS_RELIABILITY = f"""
SELECT *, if(n_true = 0, 0, n_correct / n_true) AS completeness,
       if(n_predicted = 0, 0, n_correct / n_predicted) AS reliability,
       if(n_correct = 0, 0, 2 * n_correct / (n_true + n_predicted)) AS f1
FROM (
    SELECT model_name, class_name, count(*) FILTER (y_true = class_name) AS n_true,
           count(*) FILTER (y_pred = class_name) AS n_predicted,
           count(*) FILTER (y_true = class_name AND y_pred = class_name) AS n_correct
    FROM (SELECT *, unnest({_CLASS_NAMES}) AS class_name FROM ({_SCORES}))
    GROUP BY ALL
)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS ({COMPLETENESS_RELIABILITY})
SELECT model_name, class_name AS row_name, reliability, completeness, f1, n_true AS support
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(reliability), avg(completeness), avg(f1), sum(n_true)::BIGINT
FROM classes WHERE n_true + n_predicted > 0 GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(reliability, n_true),
       weighted_avg(completeness, n_true), weighted_avg(f1, n_true), sum(n_true)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', sum(n_correct) / sum(n_true) AS share, share, share,
       sum(n_true)::BIGINT
FROM classes GROUP BY model_name
"""

_CLASS_COLUMNS = ", ".join(
    f"max({metric}) FILTER (row_name = '{name}') AS {metric}_{name.lower()}"
    for name in CLASSES
    for metric in ("completeness", "reliability")
)

MODEL_COMPARISON_REPORT = f"""
SELECT model_name, max(f1) FILTER (row_name = 'accuracy') AS accuracy,
       max(f1) FILTER (row_name = 'macro avg') AS f1_macro,
       max(f1) FILTER (row_name = 'weighted avg') AS f1_weighted, {_CLASS_COLUMNS}
FROM ({CLASSIFICATION_REPORT})
GROUP BY model_name
"""

BEST_MODEL = f"""
SELECT metric, model_name, metric_value
FROM (
    SELECT model_name, unnest(['accuracy', 'f1_macro']) AS metric,
           unnest([accuracy, f1_macro]) AS metric_value
    FROM ({MODEL_COMPARISON_REPORT})
)
QUALIFY row_number() OVER (
    PARTITION BY metric
    ORDER BY metric_value DESC, list_position(['MLP', 'CNN', 'Hybrid'], model_name) NULLS LAST,
             model_name
) = 1
"""

TEST_LOSS = f"""
SELECT model_name, count(*) AS n_rows, avg(-ln(least(greatest(p_true, 1e-7), 1 - 1e-7))) AS loss,
       avg((y_true = y_pred)::INT) AS accuracy, count(*) FILTER (y_true <> y_pred) AS n_errors,
       100 * n_errors / n_rows AS error_pct
FROM ({_SCORES})
GROUP BY model_name
"""

MISCLASSIFIED_OBJECTS = f"SELECT * FROM ({_SCORES}) WHERE y_true <> y_pred"

ERROR_PAIRS = f"""
SELECT model_name, y_true, y_pred, n_rows AS n_errors,
       n_rows / sum(n_rows) OVER (PARTITION BY model_name) AS error_share,
       (row_number() OVER (PARTITION BY model_name ORDER BY n_rows DESC, y_true, y_pred))::INT
           AS pair_rank
FROM ({CONFUSION_COUNTS})
WHERE y_true <> y_pred
"""

ERROR_FEATURE_DEVIATIONS = f"""
SELECT score_id,
       (row_number() OVER (PARTITION BY score_id ORDER BY abs(z_score) DESC, feature_no))::INT
           AS feature_rank,
       model_name, objid, feature, x AS feature_value, z_score
FROM ({MISCLASSIFIED_OBJECTS})
JOIN (
    SELECT * FROM ({SCALED_FEATURES_LONG}) QUALIFY row_no = min(row_no) OVER (PARTITION BY objid)
) USING (objid)
QUALIFY feature_rank <= 8
"""

MISCLASSIFICATION_REVIEW = f"""
SELECT list_position(
           ['Spiral-Elliptical', 'Irregular-Elliptical', 'Irregular-Spiral',
            'Spiral-Irregular', 'Elliptical-Spiral', 'Elliptical-Irregular'],
           y_true || '-' || y_pred
       ) AS priority,
       score_id, objid, y_true, y_pred, feature_rank, feature, feature_value, z_score
FROM ({ERROR_FEATURE_DEVIATIONS})
JOIN ({MISCLASSIFIED_OBJECTS}) USING (score_id, model_name, objid)
WHERE model_name = 'Hybrid'
QUALIFY dense_rank() OVER (ORDER BY priority) <= 3
    AND score_id = min(score_id) OVER (PARTITION BY priority)
"""

FIRST_EXAMPLES_PER_CLASS = f"""
SELECT model_name, y_true,
       (row_number() OVER (PARTITION BY model_name, y_true ORDER BY score_id))::INT AS example_no,
       score_id, objid, y_pred
FROM ({_SCORES})
QUALIFY example_no <= 3
"""
