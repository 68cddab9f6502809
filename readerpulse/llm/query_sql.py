"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), holders AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM holders
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

_ALNUM_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ALNUM_TOKENS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_ALNUM_TOKENS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
), item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), text_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM text_windows JOIN item_windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= len(words) AS contaminated
FROM texts JOIN totals USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(string_split({_LOWERCASE_TEXT_SQL}, chr(10))) AS lowered,
           generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace(lowered, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
