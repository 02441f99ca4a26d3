"""DuckDB reference queries for the ingest jobs."""

from tastemill.jobs.common_sql import RATING_LINES, CLEAN_RATING

_MOVIE_LINES = """
movie_fields AS (
    SELECT line_id, string_split(coalesce(array_to_string(list_transform(
               regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)
           ), ''), ''), '::') AS f
    FROM movie_lines
),
parsed AS (
    SELECT line_id, len(f) IN (2, 3) AND regexp_full_match(f[1], ' *[0-9]{1,18} *') AS valid,
           CASE WHEN valid THEN try_cast(f[1] AS BIGINT) END AS item_id,
           CASE WHEN valid THEN nullif(f[2], '') END AS title,
           CASE WHEN valid THEN nullif(f[3], '') END AS genres
    FROM movie_fields
)"""

INGEST_RATINGS = f"WITH {RATING_LINES} SELECT * EXCLUDE (file_name) FROM parsed"

INGEST_CATALOGUE = f"WITH {_MOVIE_LINES} SELECT * FROM parsed"

MERGE_RATING_DELIVERIES = f"""
WITH {RATING_LINES},
pooled AS (
    SELECT user_id, item_id, {CLEAN_RATING} AS rating, epoch_s, true AS is_stored FROM ratings
    UNION ALL SELECT user_id, item_id, rating, epoch_s, false FROM parsed WHERE valid
)
SELECT user_id, item_id, rating, epoch_s,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM pooled
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST, is_stored DESC
) = 1
"""

MERGE_CATALOGUE_FEED = f"""
WITH {_MOVIE_LINES},
latest AS (
    SELECT item_id, title, genres FROM parsed WHERE valid
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
)
SELECT latest.*,
       CASE WHEN movies.item_id IS NULL THEN 'inserted'
            WHEN latest.title IS NOT DISTINCT FROM movies.title
                AND latest.genres IS NOT DISTINCT FROM movies.genres THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest LEFT JOIN movies ON latest.item_id = movies.item_id
UNION ALL
SELECT item_id, title, genres, 'kept' FROM movies ANTI JOIN latest USING (item_id)
"""
