"""DuckDB reference queries for the jobs on stored runs."""

from tastemill.jobs.common_sql import best_run
from tastemill.jobs.embeddings_sql import TITLE_GROUP_SIMILARITY
from tastemill.jobs.metrics_sql import (
    CONFUSION_MATRIX,
    LOSS_AND_ACCURACY,
    MAP_AT_K,
    MAP_CURVE,
    ROC_AUC,
)

_WEIGHTS = """
weights AS (
    SELECT run_id, 'user' AS kind, vec FROM user_factors
    UNION ALL SELECT run_id, 'item', vec FROM item_factors
    UNION ALL SELECT run_id, 'layer', flatten(kernel) || bias FROM dense_layers
),
stored AS (
    SELECT run_id, objective,
           count(*) FILTER (kind = 'user') AS n_users, count(*) FILTER (kind = 'item') AS n_items,
           count(*) FILTER (kind = 'layer') AS n_layers,
           coalesce(sum(len(vec)), 0)::BIGINT AS n_weights,
           coalesce(sum(list_sum(list_transform(vec, lambda x: abs(x::DOUBLE)))), 0) AS magnitude
    FROM trials LEFT JOIN weights USING (run_id)
    GROUP BY run_id, objective
)"""

ARCHIVE_RUNS = f"""
WITH {_WEIGHTS}
SELECT run_id, count(label) AS n_predictions, count(*) FILTER (NOT isnan(score)) AS n_scored,
       n_users AS n_user_vectors, n_items AS n_item_vectors, n_layers, magnitude AS weight_abs_sum
FROM stored LEFT JOIN predictions USING (run_id)
GROUP BY ALL
"""

LOAD_BEST_RUN = f"""
WITH {best_run()}
SELECT run_id, model_type, embedding_size::INT AS embedding_size, batch_size::INT AS batch_size,
       epochs::INT AS epochs, test_size, validation_split, user_id, item_id, label,
       CASE WHEN NOT isnan(score) THEN score END AS score
FROM predictions JOIN best USING (run_id)
"""

CHECK_STORED_MODELS = f"""
WITH {_WEIGHTS}
SELECT s.run_id, n_users, n_items, n_weights,
       count(DISTINCT r.user_id) FILTER (u.user_id IS NULL) AS unknown_users,
       count(DISTINCT r.item_id) FILTER (i.item_id IS NULL) AS unknown_items,
       count(u.run_id + i.run_id) / nullif(count(r.user_id), 0) AS covered_share
FROM stored s
LEFT JOIN ratings r ON true
LEFT JOIN user_factors u ON u.run_id = s.run_id AND u.user_id = r.user_id
LEFT JOIN item_factors i ON i.run_id = s.run_id AND i.item_id = r.item_id
WHERE objective IS NOT NULL
GROUP BY ALL
"""

EVALUATE_BEST_RUN = f"""
WITH {best_run()},
figures AS (
    SELECT run_id, 'map_' || k AS metric, map_at_k AS figure FROM ({MAP_CURVE})
    UNION ALL SELECT run_id, cell, n_rows FROM ({CONFUSION_MATRIX})
    UNION ALL SELECT run_id, 'accuracy', accuracy FROM ({LOSS_AND_ACCURACY})
    UNION ALL SELECT run_id, 'auc', auc FROM ({ROC_AUC})
    UNION ALL SELECT run_id, 'title_similarity', mean_abs_cosine FROM ({TITLE_GROUP_SIMILARITY})
),
metrics AS (
    SELECT run_id, unnest(
        list_transform(range(1, 26), lambda k: 'map_' || k)
        || ['tn', 'fp', 'fn', 'tp', 'accuracy', 'auc', 'title_similarity']
    ) AS metric
    FROM best
)
SELECT metric, run_id,
       coalesce(figure, CASE WHEN metric IN ('tn', 'fp', 'fn', 'tp') THEN 0 END) AS value
FROM metrics LEFT JOIN figures USING (run_id, metric)
"""

RUN_LEADERBOARD = f"""
SELECT run_id, model_type, embedding_size::INT AS embedding_size, n_users, map_at_k AS map_at_10,
       row_number() OVER (ORDER BY round(map_at_k, 12), run_id)::INT AS position
FROM ({MAP_AT_K}) JOIN trials USING (run_id)
"""

LEARNING_CURVES = r"""
WITH files AS (
    SELECT *, string_split(file_name, '_') AS parts FROM histories
    WHERE regexp_full_match(
        file_name, 'history_(dot|concatenated|deep|hybrid)(_[0-9]{1,9}){3}(_0\.[0-9]{2}){2}\.pkl'
    )
),
curves AS (
    SELECT *, 'val_loss' AS metric, val_loss AS curve FROM files
    UNION ALL SELECT *, 'val_accuracy', val_accuracy FROM files
)
SELECT file_name, metric, epoch, CASE WHEN NOT isnan(point) THEN point END AS value,
       parts[2] AS model_type, parts[3]::INT AS embedding_size, parts[5]::INT AS batch_size
FROM (SELECT *, generate_subscripts(curve, 1)::INT AS epoch, unnest(curve) AS point FROM curves)
"""

CHALLENGE_BEST_RUN = f"""
WITH {best_run()},
outcomes AS (
    SELECT run_id, user_id, item_id, label, ((max(score) >= 0.5)::INT = label)::INT AS is_right
    FROM predictions WHERE NOT isnan(score) GROUP BY run_id, user_id, item_id, label
)
SELECT rival.run_id AS rival_run_id, own.run_id, count(*) AS n_shared,
       avg(own.is_right) AS accuracy, avg(rival.is_right) AS rival_accuracy,
       count(*) FILTER (own.is_right > rival.is_right) AS n_wins,
       count(*) FILTER (own.is_right < rival.is_right) AS n_losses,
       (n_wins - n_losses) / nullif(sqrt(n_wins + n_losses), 0) AS z
FROM outcomes own JOIN outcomes rival USING (user_id, item_id, label)
WHERE rival.run_id = (SELECT run_id FROM best) AND own.run_id <> rival.run_id
GROUP BY rival.run_id, own.run_id
"""
