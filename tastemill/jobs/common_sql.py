"""SQL fragments shared by the DuckDB queries. Each table is exposed as a view of the same name."""

from __future__ import annotations

CLEAN_RATING = "CASE WHEN NOT isnan(rating) THEN rating END"
LABEL = f"CASE WHEN {CLEAN_RATING} >= 3 THEN 1 ELSE 0 END"
SPLIT_CUTOFF = "(SELECT max(epoch_s) - 180 * 86400 FROM ratings)"

COUNTS = f"""
user_counts AS (SELECT user_id, count({CLEAN_RATING}) AS user_count FROM ratings GROUP BY user_id),
item_counts AS (SELECT item_id, count({CLEAN_RATING}) AS item_count FROM ratings GROUP BY item_id)"""

TAGS = """
tags AS (
    SELECT DISTINCT item_id, tag
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS tag FROM movies)
    WHERE tag <> ''
)"""

MATCHED_TITLES = """
series AS (
    SELECT title, min(item_id) AS item_id, count(*) AS n_items
    FROM movies
    WHERE contains(title, 'Orbit Run') AND item_id IN (SELECT item_id FROM ratings)
    GROUP BY title
)"""

RATING_LINES = r"""
rating_fields AS (
    SELECT *, list_transform(string_split(line_text, '::'), lambda x: trim(x, ' ')) AS f
    FROM rating_lines
),
parsed AS (
    SELECT line_id, file_name,
           len(f) = 4
               AND regexp_full_match(f[1], '[0-9]{1,18}')
               AND regexp_full_match(f[2], '[0-9]{1,18}')
               AND regexp_full_match(f[3], '([0-9]+(\.[0-9]+)?)?')
               AND regexp_full_match(f[4], '[0-9]{0,10}') AS valid,
           CASE WHEN valid THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN valid THEN try_cast(f[2] AS BIGINT) END AS item_id,
           CASE WHEN valid THEN try_cast(f[3] AS DOUBLE) END AS rating,
           CASE WHEN valid THEN try_cast(f[4] AS BIGINT) END AS epoch_s
    FROM rating_fields
)"""

RANKED_PREDICTIONS = """
scored AS (SELECT * FROM predictions WHERE NOT isnan(score)),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, user_id ORDER BY score DESC, item_id, label
    )::INT AS rank
    FROM scored
),
ranked AS (
    SELECT *, sum(label) OVER (PARTITION BY run_id, user_id ORDER BY rank)::BIGINT AS hits
    FROM numbered
    WHERE rank <= 25
),
user_ap AS (
    SELECT run_id, user_id, k::INT AS k,
           coalesce(avg(hits / rank) FILTER (label = 1 AND rank <= k), 0) AS ap
    FROM (SELECT *, unnest(range(1, 26)) AS k FROM ranked)
    GROUP BY ALL
)"""


def best_run(model_type: str = "%") -> str:
    """Return CTEs for the ``best`` trial and its double-precision ``users`` and ``items`` vectors."""
    return f"""
best AS (
    SELECT * FROM trials
    WHERE objective IS NOT NULL AND model_type LIKE '{model_type}'
    ORDER BY objective, run_id LIMIT 1
),
users AS (SELECT user_id, vec::DOUBLE[] AS u FROM user_factors JOIN best USING (run_id)),
items AS (SELECT item_id, vec::DOUBLE[] AS v FROM item_factors JOIN best USING (run_id))"""


def roc_auc_query(relation: str, group_cols: str) -> str:
    """Return a query that computes ROC AUC per group using the rank-sum formula."""
    return f"""
    SELECT {group_cols}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           avg(((score >= 0.5)::INT = label)::INT) AS accuracy,
           (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {relation} WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY score)
    )
    GROUP BY {group_cols}"""


# Requires a preceding ``fitted(feature, x)`` CTE.
QUANTILE_KNOTS = """
placed AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS place FROM fitted),
wanted AS (
    SELECT feature, n - 1 AS span, greatest(least(n, 1000) - 1, 1) AS steps,
           unnest(range(least(n, 1000))) AS knot
    FROM (SELECT feature, count(*) AS n FROM fitted GROUP BY feature)
),
knots AS (
    SELECT w.feature, knot::INT AS knot, knot / steps AS level,
           low.x + (high.x - low.x) * (knot * span % steps) / steps AS value
    FROM wanted w
    JOIN placed low ON low.feature = w.feature AND low.place = knot * span // steps
    JOIN placed high
        ON high.feature = w.feature AND high.place = least(knot * span // steps + 1, span)
)"""

# Requires ``knots`` and an ``unscaled(feature, x)`` CTE holding the distinct values to scale.
QUANTILE_LEVELS = """
neighbours AS (
    SELECT feature, x, min(value) AS lowest, max(value) AS highest,
           avg(level) FILTER (value = x) AS own_level,
           max(value) FILTER (value < x) AS below, max(level) FILTER (value < x) AS level_below,
           min(value) FILTER (value > x) AS above, min(level) FILTER (value > x) AS level_above
    FROM unscaled JOIN knots USING (feature)
    GROUP BY ALL
),
levels AS (
    SELECT feature, x,
           CASE WHEN x <= lowest THEN 0 WHEN x >= highest THEN 1
                ELSE coalesce(own_level,
                    level_below + (level_above - level_below) * (x - below) / (above - below))
           END AS scaled
    FROM neighbours
)"""
