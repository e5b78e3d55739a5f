-- "documents" has every numbered prescription of every file that is a complete JSON array.
readable_files AS (
    SELECT file_id, landed_at, TRY_CAST(try(decode(content)) AS JSON) AS body
    FROM landed_files
    WHERE folder = 'prescriptions'
),
documents AS (
    SELECT file_id, landed_at, n - 1 AS document_pos, document,
           document -> 'prescripcion' AS header,
           header ->> 'NoPrescripcion' AS prescription_no,
           CASE WHEN regexp_matches(header ->> 'FPrescripcion', '^\d{4}-\d\d-\d\d')
               THEN TRY_CAST((header ->> 'FPrescripcion')[1:10] AS DATE) END AS prescribed_on,
           (-epoch_us(landed_at), -file_id, n) AS priority
    FROM readable_files, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS d(document, n)
    WHERE json_type(body) = 'ARRAY' AND prescription_no IS NOT NULL
)
