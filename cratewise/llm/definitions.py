"""Reference DuckDB SQL for corpus plans. It documents their expected results, and tests compare the plans to it."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, coalesce(text, '') AS text FROM documents
    UNION ALL
    SELECT item_id, true, coalesce(text, '') FROM benchmark
), lowered AS (
    SELECT id, is_item, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM texts
), worded AS (
    SELECT id, is_item, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered
), item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS wording
    FROM (
        SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS place
        FROM worded WHERE is_item AND len(words) > 0
    )
), document_windows AS (
    SELECT id AS doc_id, place, width, array_to_string(words[place:place + width - 1], ' ') AS wording
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
        WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (wording, width)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), digests AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 161, 5)], ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM digests
"""
