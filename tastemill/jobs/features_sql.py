"""DuckDB reference queries for the feature jobs."""

from tastemill.jobs.common_sql import (
    COUNTS,
    SPLIT_CUTOFF,
    QUANTILE_KNOTS,
    LABEL,
    QUANTILE_LEVELS,
    MATCHED_TITLES,
    TAGS,
)

LABEL_INTERACTIONS = f"""
WITH {COUNTS}
SELECT user_id, item_id, {LABEL} AS label, make_timestamp(epoch_s * 1000000) AS ts,
       user_count, item_count, title, true AS observed
FROM ratings
JOIN user_counts USING (user_id) JOIN item_counts USING (item_id) LEFT JOIN movies USING (item_id)
"""

ITEM_TAGS = f"""
WITH {TAGS}
SELECT item_id, tag, count(*) OVER (PARTITION BY item_id)::INT AS n_tags FROM tags
"""

USER_TAG_PROFILES = f"""
WITH {TAGS}
SELECT user_id, tag, count(DISTINCT item_id) AS n_items,
       count(DISTINCT item_id) FILTER ({LABEL} = 1) AS n_liked
FROM ratings JOIN tags USING (item_id)
GROUP BY ALL
"""

DATASET_SUMMARY = f"""
SELECT count(*) FILTER ({LABEL} = 1) AS n_positive, count(*) - n_positive AS n_negative,
       n_positive - n_negative AS deficit,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id
FROM ratings
"""

ITEM_POPULARITY = f"""
WITH {COUNTS}
SELECT item_id, title, item_count, ln(nullif(item_count, 0)) AS log_count
FROM item_counts LEFT JOIN movies USING (item_id)
"""

MATCH_TITLES = f"WITH {MATCHED_TITLES} SELECT * FROM series"

_TRAIN_KNOTS = f"""{COUNTS},
dated AS (
    SELECT user_id, item_id, CASE WHEN epoch_s < {SPLIT_CUTOFF} THEN 'train' ELSE 'test' END AS split,
           user_count, item_count
    FROM ratings JOIN user_counts USING (user_id) JOIN item_counts USING (item_id)
    WHERE epoch_s IS NOT NULL
),
counts AS (
    SELECT split, 'user_count' AS feature, user_count AS x FROM dated
    UNION ALL SELECT split, 'item_count', item_count FROM dated
),
fitted AS (SELECT feature, x FROM counts WHERE split = 'train'),
{QUANTILE_KNOTS}"""

FIT_QUANTILE_SCALER = f"WITH {_TRAIN_KNOTS} SELECT * FROM knots"

QUANTILE_SCALE_COUNTS = f"""
WITH {_TRAIN_KNOTS},
unscaled AS (SELECT DISTINCT feature, x FROM counts),
{QUANTILE_LEVELS}
SELECT dated.*, u.scaled AS user_scaled, i.scaled AS item_scaled
FROM dated
LEFT JOIN levels u ON u.feature = 'user_count' AND u.x = user_count
LEFT JOIN levels i ON i.feature = 'item_count' AND i.x = item_count
"""
