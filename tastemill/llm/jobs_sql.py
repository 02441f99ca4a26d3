"""DuckDB SQL reference implementations of selected corpus jobs, over the same tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_UNPUNCTUATED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_query(table: str, key: str, words_expr: str, max_length: int) -> str:
    """Build a query for the n-gram (``run``) of up to ``max_length`` words at each ``place``."""
    return f"""
    SELECT {key}, n_words, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {max_length - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, text_no, len(w) AS n_words, unnest(w) AS word, unnest(range(len(w))) AS place
        FROM (SELECT {key}, row_number() OVER () AS text_no, {words_expr} AS w FROM {table})
    )"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_query("documents", "doc_id", _WORDS, 5)}) WHERE len(run) = least(5, n_words)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT other_id, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS text_id
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH windows AS (
    SELECT item_id, len(run) AS n, array_to_string(run, ' ') AS phrase
    FROM ({_ngrams_query("benchmark", "item_id", _UNPUNCTUATED_WORDS, 10)}) WHERE len(run) = least(10, n_words)
),
phrases AS (
    SELECT doc_id, place, array_to_string(run[:n], ' ') AS phrase
    FROM ({_ngrams_query("documents", "doc_id", _UNPUNCTUATED_WORDS, 10)}), (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS names
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len({_UNPUNCTUATED_WORDS}) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(names, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
linked AS (
    SELECT *, if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM linked
"""

_SEGMENTS = rf"""(
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
)"""
_SEGMENT_WORDS = r"regexp_extract_all(piece, '[^\x20\x09]+')"

TOP_COLLOCATIONS = f"""
WITH runs AS MATERIALIZED ({_ngrams_query(_SEGMENTS, "lang", _SEGMENT_WORDS, 5)}),
totals AS (SELECT lang, count(*) AS n FROM runs GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, run[:size] AS words, count(*) AS f
    FROM (SELECT lang, run, unnest(range(1, len(run) + 1)) AS size FROM runs)
    GROUP BY ALL HAVING f >= 100
),
nested AS (
    SELECT lang, words[first:last] AS words, f
    FROM counts, range(1, 5) a(first), range(2, 6) b(last)
    WHERE last <= len(words) AND last - first + 1 BETWEEN 2 AND len(words) - 1
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM counts ANTI JOIN nested USING (lang, words, f)
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r, n,
           (1000 * c.f::HUGEINT * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:cut]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           [('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT doc_id, whole, len(units) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[:a], ''), '') AS prefix,
           coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1:], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
