"""DuckDB reference queries for the metric jobs."""

from tastemill.jobs.common_sql import COUNTS, RANKED_PREDICTIONS, TAGS, roc_auc_query

_THRESHOLDS = """
per_score AS (
    SELECT run_id, score AS threshold, sum(label) AS p, sum(1 - label) AS q
    FROM predictions WHERE NOT isnan(score) GROUP BY ALL
),
thresholds AS (
    SELECT *, row_number() OVER down AS place, sum(p) OVER down AS tp, sum(q) OVER down AS fp,
           nullif(sum(p) OVER run, 0) AS all_p, nullif(sum(q) OVER run, 0) AS all_q,
           coalesce(lead(p) OVER down = p AND lead(q) OVER down = q, false) AS same_step
    FROM per_score
    WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY threshold DESC)
)"""

LOSS_AND_ACCURACY = """
WITH clipped AS (
    SELECT *, coalesce(NOT isnan(score), false) AS usable,
           least(greatest(score::DOUBLE, 1e-7), 1 - 1e-7) AS s
    FROM predictions
)
SELECT run_id, count(*) FILTER (usable) AS n_scored, count(*) FILTER (NOT usable) AS n_unscored,
       avg(((score >= 0.5)::INT = label)::INT) FILTER (usable) AS accuracy,
       avg(-ln(CASE WHEN label = 1 THEN s ELSE 1 - s END)) FILTER (usable) AS loss
FROM clipped GROUP BY run_id
"""

CONFUSION_MATRIX = """
SELECT run_id, cell, count(*) FILTER (cell = own_cell) AS n_rows, n_rows / count(*) AS share
FROM (
    SELECT run_id, unnest(['tn', 'fp', 'fn', 'tp']) AS cell,
           ['tn', 'fp', 'fn', 'tp'][1 + 2 * label + (score >= 0.5)::INT] AS own_cell
    FROM predictions WHERE NOT isnan(score)
)
GROUP BY run_id, cell
"""

ROC_CURVE = f"""
WITH {_THRESHOLDS}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place) AS point_no, threshold,
       fp / all_q AS fpr, tp / all_p AS tpr
FROM thresholds WHERE place = 1 OR NOT same_step
UNION ALL
SELECT run_id, 0, NULL, 0 / all_q, 0 / all_p FROM thresholds WHERE place = 1
"""

ROC_AUC = f"""
WITH {RANKED_PREDICTIONS}
SELECT * EXCLUDE (accuracy) FROM ({roc_auc_query("scored", "run_id")})
"""

PRECISION_RECALL_CURVE = f"""
WITH {_THRESHOLDS}
SELECT run_id, place AS point_no, threshold,
       tp / (tp + fp) AS precision_value, tp / all_p AS recall_value
FROM thresholds
UNION ALL
SELECT run_id, 0, NULL, 1, 0 FROM thresholds WHERE place = 1
"""

METRICS_BY_TAG = f"""
WITH {TAGS}, {RANKED_PREDICTIONS}
SELECT run_id, tag, n_positive + n_negative AS n_rows, accuracy, auc
FROM ({roc_auc_query("scored JOIN tags USING (item_id)", "run_id, tag")})
"""

TOP_K_RUNNING_PRECISION = f"""
WITH {RANKED_PREDICTIONS}
SELECT run_id, user_id, rank, item_id, label, score, hits, hits / rank AS precision_at_rank
FROM ranked WHERE rank <= 10
"""

MAP_AT_K = f"""
WITH {RANKED_PREDICTIONS}
SELECT run_id, count(*) AS n_users, avg(ap) AS map_at_k FROM user_ap WHERE k = 10 GROUP BY run_id
"""

MAP_AT_K_TIED = f"""
WITH {RANKED_PREDICTIONS},
kept AS (
    SELECT *, avg(label) OVER (PARTITION BY run_id, user_id ORDER BY score DESC) AS share
    FROM ranked WHERE rank <= 10
)
SELECT run_id, count(*) AS n_users, avg(ap) AS map_tied
FROM (SELECT run_id, user_id, coalesce(avg(share) FILTER (label = 1), 0) ap FROM kept GROUP BY ALL)
GROUP BY run_id
"""

MAP_CURVE = f"""
WITH {RANKED_PREDICTIONS}
SELECT run_id, k, avg(ap) AS map_at_k FROM user_ap GROUP BY ALL
"""

MAP_BY_USER_ACTIVITY = f"""
WITH {COUNTS}, {RANKED_PREDICTIONS}
SELECT run_id, coalesce(2 ** floor(log2(nullif(user_count, 0))), 0)::BIGINT AS band,
       count(*) AS n_users, avg(ap) AS map_at_10
FROM user_ap LEFT JOIN user_counts USING (user_id)
WHERE k = 10
GROUP BY ALL
"""

COMPARE_RUNS_BY_USER = f"""
WITH {RANKED_PREDICTIONS}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_users,
       count(*) FILTER (a.ap - b.ap > 1e-9) AS a_better,
       count(*) FILTER (a.ap - b.ap < -1e-9) AS b_better,
       avg(a.ap) AS map_a, avg(b.ap) AS map_b
FROM user_ap a JOIN user_ap b USING (user_id, k)
WHERE k = 10 AND a.run_id < b.run_id
GROUP BY ALL
"""
