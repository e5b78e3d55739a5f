WITH document_terms AS (
    SELECT row_no, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents)
),
postings AS MATERIALIZED (
    SELECT row_no, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS n
    FROM document_terms
    GROUP BY row_no, doc_id, term
),
corpus AS (
    SELECT count(DISTINCT row_no) AS document_count, sum(tf) AS term_count FROM postings
),
weights AS (
    SELECT term, floor(1000 * ln((2 * document_count + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term, document_count
),
item_terms AS (
    SELECT item_id, md5(text) AS wording, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
),
scores AS (
    SELECT item_id, wording, doc_id, sum(weight * (
        (1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * document_count) // term_count))
    ))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, wording, row_no, doc_id
)
SELECT
    item_id,
    row_number() OVER (
        PARTITION BY item_id, wording ORDER BY score DESC, doc_id NULLS LAST
    )::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
