"""Brute-force DuckDB reference queries for the scoring and recommendation jobs."""

from __future__ import annotations

from tastemill.jobs.common_sql import (
    COUNTS,
    SPLIT_CUTOFF,
    QUANTILE_KNOTS,
    LABEL,
    QUANTILE_LEVELS,
    RATING_LINES,
    best_run,
)


def dot_top_n_query(seen_table: str) -> str:
    """Build a query for the top 10 ``items`` per row of ``users``, excluding ``seen_table`` pairs."""
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
           item_id, score
    FROM (SELECT user_id, item_id, list_dot_product(u, v) AS score FROM users, items)
    ANTI JOIN {seen_table} USING (user_id, item_id)
    QUALIFY rank <= 10"""


_PAIRS = """
pairs AS (
    SELECT user_id, item_id, users.u IS NOT NULL AND items.v IS NOT NULL AS known,
           coalesce(users.u, zeros) AS u, coalesce(items.v, zeros) AS v
    FROM (
        SELECT DISTINCT user_id, item_id,
               (SELECT list_resize([0::DOUBLE], embedding_size::INT, 0) FROM best) AS zeros
        FROM ratings WHERE EXISTS (SELECT * FROM best)
    )
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)"""

_DENSE_UNITS = """
units AS (
    SELECT layer_no, j, list_transform(kernel, lambda weights: weights[j]::DOUBLE) AS w, bias[j] b
    FROM (SELECT *, generate_subscripts(bias, 1) j FROM dense_layers SEMI JOIN best USING (run_id))
)"""


def _forward_pass_query(inputs: str, n_layers: int) -> str:
    """Build a query that passes each row's feature vector ``x`` through the layers to a ``score``."""
    for layer_no in range(1, n_layers):
        inputs = f"""(
        SELECT user_id, item_id, list(greatest(list_dot_product(x, w) + b, 0) ORDER BY j) AS x
        FROM {inputs} JOIN units ON layer_no = {layer_no} GROUP BY user_id, item_id)"""
    return f"""
    SELECT user_id, item_id, list_dot_product(x, w) + b AS score
    FROM {inputs} JOIN units ON layer_no = {n_layers}"""


def _dense_scores_query(model_type: str) -> str:
    return f"""
WITH {best_run(model_type)}, {_PAIRS}, {_DENSE_UNITS},
inputs AS (SELECT user_id, item_id, u || v AS x FROM pairs)
SELECT '{model_type}' AS model_type, user_id, item_id, known, score, (score >= 0.5)::INT predicted
FROM pairs JOIN ({_forward_pass_query("inputs", 2)}) USING (user_id, item_id)"""


SCORE_PAIRS_DOT = f"""
WITH {best_run("dot")}, {_PAIRS}
SELECT user_id, item_id, known, list_dot_product(u, v) AS score, (score >= 0.5)::INT AS predicted
FROM pairs
"""

SCORE_PAIRS_DENSE = (
    f"({_dense_scores_query('concatenated')}) UNION ALL ({_dense_scores_query('deep')})"
)

SCORE_PAIRS_HYBRID = f"""
WITH {best_run("hybrid")}, {_PAIRS}, {_DENSE_UNITS}, {COUNTS},
fitted AS (SELECT '' AS feature, user_count AS x FROM ratings JOIN user_counts USING (user_id)),
unscaled AS (SELECT DISTINCT * FROM fitted),
{QUANTILE_KNOTS}, {QUANTILE_LEVELS},
activities AS (SELECT user_id, scaled AS activity FROM user_counts JOIN levels ON x = user_count),
inputs AS (
    SELECT user_id, item_id, u || v || [activity] AS x FROM pairs JOIN activities USING (user_id)
)
SELECT user_id, item_id, known, activity, score, (score >= 0.5)::INT AS predicted
FROM pairs JOIN activities USING (user_id)
JOIN ({_forward_pass_query("inputs", 3)}) USING (user_id, item_id)
"""

RECOMMEND_DOT = f"""
WITH {best_run("dot")}, lists AS ({dot_top_n_query("ratings")})
SELECT lists.*, title FROM lists LEFT JOIN movies USING (item_id)
"""

ITEM_AUDIENCES = f"""
WITH {best_run("dot")}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM (SELECT user_id, item_id, list_dot_product(u, v) AS score FROM users, items)
ANTI JOIN ratings USING (user_id, item_id)
QUALIFY rank <= 10
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {best_run("dot")}, {RATING_LINES},
seen AS (
    SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM parsed WHERE valid
),
earlier AS ({dot_top_n_query("ratings")}),
later AS ({dot_top_n_query("seen")})
SELECT later.*, earlier.rank IS NULL AS is_new FROM later LEFT JOIN earlier USING (user_id, item_id)
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {best_run("dot")}, {COUNTS}, lists AS ({dot_top_n_query("ratings")})
SELECT item_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       avg(rank) AS mean_rank, coalesce(any_value(item_count), 0) AS item_count
FROM items LEFT JOIN lists USING (item_id) LEFT JOIN item_counts USING (item_id)
GROUP BY item_id
"""

BACKTEST_RECOMMENDATIONS = f"""
WITH {best_run("dot")},
seen AS (SELECT user_id, item_id FROM ratings WHERE epoch_s < {SPLIT_CUTOFF}),
lists AS ({dot_top_n_query("seen")}),
relevant AS (
    SELECT user_id, item_id FROM ratings JOIN users USING (user_id) JOIN items USING (item_id)
    WHERE epoch_s >= {SPLIT_CUTOFF} AND {LABEL} = 1
    EXCEPT SELECT * FROM seen
),
judged AS (
    SELECT user_id, count(rank) OVER (PARTITION BY user_id ORDER BY rank) / rank AS share
    FROM relevant LEFT JOIN lists USING (user_id, item_id)
)
SELECT user_id, count(*) AS n_relevant, count(share) AS hits, coalesce(avg(share), 0) AS ap
FROM judged GROUP BY user_id
"""
