"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from tastemill.jobs.common_sql import LABEL, RATING_LINES, CLEAN_RATING, TAGS, best_run
from tastemill.jobs.recommendations_sql import dot_top_n_query

STREAM_INGEST_RATINGS = f"""
WITH {RATING_LINES}
SELECT file_name, count(*) FILTER (valid) AS n_loaded, count(*) FILTER (NOT valid) AS n_rejected,
       count(*) FILTER (rating >= 3) AS n_positive
FROM parsed GROUP BY file_name
"""

STREAM_RATING_COUNTS = f"""
SELECT entity, id, count({CLEAN_RATING}) AS n_ratings, sum({LABEL})::BIGINT AS n_positive,
       max(epoch_s) AS last_epoch_s
FROM (SELECT *, unnest(['user', 'item']) AS entity, unnest([user_id, item_id]) AS id FROM ratings)
GROUP BY entity, id
"""

STREAM_LATEST_RATINGS = f"""
SELECT *, {LABEL} AS label
FROM (SELECT user_id, item_id, {CLEAN_RATING} AS rating, epoch_s FROM ratings)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST
) = 1
"""

STREAM_TAG_PROFILES = f"""
WITH {TAGS}
SELECT user_id, coalesce(string_agg(tag, '|' ORDER BY tag), '') AS tags, count(tag)::INT AS n_tags
FROM (SELECT DISTINCT user_id, tag FROM ratings LEFT JOIN tags USING (item_id))
GROUP BY user_id
"""

STREAM_DAILY_MODEL_QUALITY = f"""
WITH {best_run("dot")},
judged AS (
    SELECT make_timestamp(epoch_s * 1000000)::DATE AS event_date,
           2 * {LABEL} + (list_dot_product(u, v) >= 0.5)::INT AS cell
    FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
    WHERE epoch_s IS NOT NULL
)
SELECT event_date, count(*) FILTER (cell IS NULL) AS n_unknown,
       count(*) FILTER (cell = 0) AS tn, count(*) FILTER (cell = 1) AS fp,
       count(*) FILTER (cell = 2) AS fn, count(*) FILTER (cell = 3) AS tp
FROM judged GROUP BY event_date
"""

STREAM_RECOMMENDATIONS = f"""
WITH {best_run("dot")}
SELECT * FROM ({dot_top_n_query("ratings")}) WHERE user_id IN (SELECT user_id FROM ratings)
"""
