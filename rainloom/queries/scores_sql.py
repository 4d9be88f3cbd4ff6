"""DuckDB SQL equivalents of the model evaluation and report queries."""

_MODEL_KEY_SQL = "run_id, feature_set, model_name"

OUTCOMES_CTE = (
    "outcomes AS (SELECT DISTINCT * FROM predictions WHERE actual IS NOT NULL)"
)

CONFUSION_AGGREGATES = """
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
    avg((actual = predicted)::INT) AS accuracy,
    list_avg([avg(predicted) FILTER (actual = 1), avg(1 - predicted) FILTER (actual = 0)]) AS balanced_accuracy"""

_LATEST_RESULTS_CTE = f"""
latest AS (FROM run_results QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEY_SQL} ORDER BY result_id DESC) = 1)"""

CONFUSION_METRICS = f"""
WITH {OUTCOMES_CTE}
SELECT {_MODEL_KEY_SQL}, {CONFUSION_AGGREGATES},
    if(min(actual) < max(actual) AND min(predicted) < max(predicted), corr(actual, predicted), 0) AS mcc
FROM outcomes GROUP BY {_MODEL_KEY_SQL}
"""

PRECISION_RECALL_F1 = f"""
WITH {OUTCOMES_CTE},
classes AS (
    SELECT {_MODEL_KEY_SQL}, class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (predicted = class) AS calls, count(*) FILTER (actual = class AND predicted = class) AS hits,
        if(hits = 0, 0, hits / calls) AS p, if(hits = 0, 0, hits / support) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM outcomes) GROUP BY {_MODEL_KEY_SQL}, class
)
SELECT {_MODEL_KEY_SQL}, 'macro' AS averaging, avg(p) AS mean_precision, avg(r) AS mean_recall, avg(f) AS mean_f1
FROM classes WHERE support + calls > 0 GROUP BY ALL
UNION ALL
SELECT {_MODEL_KEY_SQL}, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support)
FROM classes GROUP BY ALL
UNION ALL
SELECT {_MODEL_KEY_SQL}, 'binary', p, r, f FROM classes WHERE class = 1
UNION ALL
SELECT {_MODEL_KEY_SQL}, 'micro', sum(hits) / sum(calls), sum(hits) / sum(support), sum(hits) / sum(support)
FROM classes GROUP BY ALL
"""

RANKING_METRICS = f"""
WITH {OUTCOMES_CTE},
ranked AS (
    SELECT prediction_id, actual AS class,
        (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(actual) OVER down AS precision_here
    FROM outcomes WHERE isfinite(score)
    WINDOW up AS (PARTITION BY {_MODEL_KEY_SQL} ORDER BY score), down AS (PARTITION BY {_MODEL_KEY_SQL} ORDER BY score DESC)
)
SELECT {_MODEL_KEY_SQL}, count(*) FILTER (class = 1) AS positives, count(*) FILTER (class = 0) AS negatives,
    (sum(mid_rank * class) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
    if(negatives > 0, avg(precision_here) FILTER (class = 1), NULL) AS pr_auc
FROM outcomes LEFT JOIN ranked USING (prediction_id) GROUP BY {_MODEL_KEY_SQL}
"""

_BEST_RESULT_COLUMNS = "feature_set, model_name, accuracy, balanced_accuracy, mean_f1, mcc, roc_auc, pr_auc"

BEST_RESULTS = f"""
WITH {_LATEST_RESULTS_CTE}
SELECT run_id, 'f1' AS criterion, {_BEST_RESULT_COLUMNS} FROM latest WHERE NOT isnan(mean_f1)
QUALIFY row_number() OVER (PARTITION BY run_id, feature_set ORDER BY mean_f1 DESC, model_name) = 1
UNION ALL
SELECT run_id, 'balanced_accuracy', {_BEST_RESULT_COLUMNS} FROM latest WHERE NOT isnan(balanced_accuracy)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY balanced_accuracy DESC, model_name, feature_set) = 1
"""

REPORT_RESULTS = f"""
WITH {_LATEST_RESULTS_CTE},
sets AS (
    SELECT run_id, feature_set,
        first(extraction_seconds ORDER BY result_id) FILTER (NOT isnan(extraction_seconds)) AS first_seconds
    FROM run_results GROUP BY run_id, feature_set
)
SELECT {_MODEL_KEY_SQL}, result_id IS NOT NULL AS present,
    if(NOT isnan(mean_precision), mean_precision, 0) AS mean_precision,
    if(NOT isnan(mean_recall), mean_recall, 0) AS mean_recall,
    if(NOT isnan(mean_f1), mean_f1, 0) AS mean_f1,
    if(NOT isnan(model_seconds), model_seconds, 0) AS model_seconds,
    first_seconds AS extraction_seconds
FROM sets JOIN (SELECT DISTINCT run_id, model_name FROM run_results) USING (run_id)
    LEFT JOIN latest USING ({_MODEL_KEY_SQL})
"""
