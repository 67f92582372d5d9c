"""Brute-force DuckDB reference queries that define the expected output of some reports over the same tables."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0
), windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run FROM items
), runs AS (
    SELECT n, start, list(word) OVER (PARTITION BY n ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
), occurrences AS (
    SELECT n, item, start, size
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS taken FROM runs)
    JOIN windows ON ahead[1:taken] = run
), hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT n, item, unnest(range(start, start + size)) AS word FROM occurrences)
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.n = hits.n
"""

ARCHIVED_PAGES = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 161, 5)], ''
       ) AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM captures
"""
