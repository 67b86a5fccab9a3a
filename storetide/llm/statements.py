"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements read views named after the input tables. They enumerate every window, so they are
only suitable for samples.
"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_TERMS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_TERMS_SQL} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, words[place:place + 9] AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM items)
    WHERE place = 1 OR place + 9 <= len(words)
), places AS (
    SELECT row_id, place, word,
        list(word) OVER (
            PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM places JOIN windows ON word = phrase[1] AND ahead[1:len(phrase)] = phrase
), totals AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
"""

WEB_ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS original
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 100 AND page_id IS DISTINCT FROM original AS revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisit THEN original END AS refers_to
FROM judged
"""

WORDS_OUTSIDE_REPEATS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, place, word, count(*) OVER ahead = 35 AS whole,
        string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row_id, place, word, whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
), totals AS (
    SELECT row_id, count(*) FILTER (gone) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS kept
    FROM judged GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_id)
"""
