"""DuckDB reference queries for the embedding jobs that have exact results."""

from tastemill.jobs.common_sql import MATCHED_TITLES, TAGS, best_run

_NONZERO_VECTORS = """
directed AS (
    SELECT run_id, item_id, vec::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM item_factors WHERE norm > 0
)"""
_COSINE = "list_dot_product(a.v, b.v) / (a.norm * b.norm)"

NORMALIZE_EMBEDDINGS = f"""
WITH {best_run()},
vectors AS (
    SELECT 'user' AS entity, user_id AS id, u AS vec FROM users
    UNION ALL SELECT 'item', item_id, v FROM items
)
SELECT entity, id, generate_subscripts(vec, 1)::INT AS position,
       unnest(vec) / nullif(sqrt(list_dot_product(vec, vec)), 0) AS value
FROM vectors
"""

TITLE_PAIR_COSINES = f"""
WITH {best_run()}, {MATCHED_TITLES}, {_NONZERO_VECTORS},
members AS (SELECT * FROM directed JOIN best USING (run_id) JOIN series USING (item_id))
SELECT a.item_id AS item_a, b.item_id AS item_b, a.title AS title_a, b.title AS title_b,
       {_COSINE} AS cosine
FROM members a JOIN members b ON a.item_id < b.item_id
"""

TITLE_GROUP_SIMILARITY = f"""
WITH {MATCHED_TITLES}, {_NONZERO_VECTORS},
members AS (SELECT * FROM directed SEMI JOIN series USING (item_id))
SELECT runs.run_id, count(DISTINCT a.item_id) AS n_items, avg(abs({_COSINE})) AS mean_abs_cosine
FROM (SELECT DISTINCT run_id FROM item_factors) runs
LEFT JOIN members a ON a.run_id = runs.run_id
LEFT JOIN members b ON b.run_id = a.run_id AND a.item_id < b.item_id
GROUP BY ALL
"""

TAG_GROUP_SIMILARITY = f"""
WITH {TAGS}, {_NONZERO_VECTORS},
members AS (SELECT * FROM directed JOIN tags USING (item_id))
SELECT a.run_id, a.tag, count(DISTINCT a.item_id) AS n_items,
       avg({_COSINE}) AS mean_cosine, avg(abs({_COSINE})) AS mean_abs_cosine
FROM members a
LEFT JOIN members b ON a.run_id = b.run_id AND a.tag = b.tag AND a.item_id < b.item_id
GROUP BY ALL
"""

SIMILAR_ITEMS = f"""
WITH {best_run()}, {_NONZERO_VECTORS},
members AS (SELECT * FROM directed SEMI JOIN best USING (run_id)),
nearest AS (
    SELECT item_id, generate_subscripts(ten, 1)::INT AS rank, unnest(ten, recursive := true)
    FROM (
        SELECT item_id, min({{distance: -round(cosine, 9), id: id, cosine: cosine}}, 10) AS ten
        FROM (SELECT a.item_id, b.item_id AS id, {_COSINE} AS cosine FROM members a, members b)
        WHERE item_id <> id
        GROUP BY item_id
    )
)
SELECT nearest.item_id, rank, id AS neighbor_id, title AS neighbor_title, cosine
FROM nearest LEFT JOIN movies ON movies.item_id = id
"""
