"""DuckDB reference queries for the dataset jobs that do not use random sampling."""

from tastemill.jobs.common_sql import SPLIT_CUTOFF, LABEL, TAGS

_CANDIDATES = f"""{TAGS},
tagged AS (SELECT DISTINCT user_id, item_id, tag FROM ratings LEFT JOIN tags USING (item_id)),
profiles AS (SELECT user_id, list(DISTINCT tag) AS profile FROM tagged GROUP BY user_id),
rated_items AS (SELECT item_id, list(DISTINCT tag) AS own_tags FROM tagged GROUP BY item_id),
candidates AS (
    SELECT user_id, item_id FROM profiles JOIN rated_items ON NOT list_has_any(profile, own_tags)
    EXCEPT SELECT user_id, item_id FROM ratings
)"""

DISSIMILAR_CANDIDATES = f"WITH {_CANDIDATES} SELECT * FROM candidates"

NEGATIVE_POOL_SIZES = f"""
WITH {_CANDIDATES},
per_user AS (
    SELECT user_id, count(*) AS n_rows,
           (SELECT count(*) FROM rated_items) - count(DISTINCT item_id) AS n_unseen
    FROM ratings GROUP BY user_id
),
sizes AS (
    SELECT per_user.*, coalesce(n, 0) AS n_dissimilar, n IS NULL AS fallback,
           coalesce(n, least(n_rows, n_unseen)) AS pool_size
    FROM per_user
    LEFT JOIN (SELECT user_id, count(*) AS n FROM candidates GROUP BY user_id) USING (user_id)
)
SELECT *, pool_size / nullif(sum(pool_size) OVER (), 0) AS pool_share FROM sizes
"""

TEMPORAL_SPLIT = f"""
WITH train AS (SELECT * FROM ratings WHERE epoch_s < {SPLIT_CUTOFF})
SELECT user_id, item_id, epoch_s, {LABEL} AS label,
       CASE WHEN epoch_s IS NULL THEN 'undated'
            WHEN epoch_s < {SPLIT_CUTOFF} THEN 'train'
            WHEN user_id IN (SELECT user_id FROM train)
                AND item_id IN (SELECT item_id FROM train) THEN 'test'
            ELSE 'cold' END AS split
FROM ratings
"""
