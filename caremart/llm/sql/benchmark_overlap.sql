WITH texts AS (
    SELECT row_number() OVER () AS row_key, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_key, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM worded WHERE row_key IS NULL AND len(words) > 0
), runs AS (
    SELECT row_key, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE row_key IS NOT NULL
), hit_words AS (
    SELECT row_key, item_id, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (run)
), findings AS (
    SELECT row_key, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_key
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, findings.row_key IS NOT NULL AS contaminated
FROM worded LEFT JOIN findings USING (row_key)
WHERE worded.row_key IS NOT NULL
