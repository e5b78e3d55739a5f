WITH {{workbook_rows}},
products AS (
    SELECT upper(trim(legal_code, E' \t\r\n')) AS code,
           translate(upper(name), 'ÁÉÍÓÚ', 'AEIOU') AS name
    FROM code_lists WHERE kind = 'product' AND legal_code IS NOT NULL
),
booked AS (
    SELECT upload_id, row_no,
           translate(upper(trim(specialty, E' \t\r\n')), 'ÁÉÍÓÚ', 'AEIOU') AS specialty
    FROM regional_specialties
    WHERE trim(specialty, E' \t\r\n') NOT IN ('', 'None', 'nan', 'NAN', 'NaT')
),
delivered AS (
    SELECT upload_id, row_no, regexp_extract_all(col['prestacion'].text, '[0-9]+') AS runs
    FROM data_rows WHERE folder = 'regional' AND sheet_no = 0
),
visits AS (
    SELECT upload_id, row_no, specialty, procedure_code AS original_code, runs,
           CASE WHEN site || document_type || document_number IS NOT NULL
                 AND count(DISTINCT specialty) OVER patient = 1
               THEN min(specialty) OVER patient END AS only_specialty
    FROM ({{plans.bookings.regional_bookings_load}})
    JOIN delivered USING (upload_id, row_no) LEFT JOIN booked USING (upload_id, row_no)
    WINDOW patient AS (PARTITION BY site, document_type, document_number)
),
evidence AS (
    SELECT *,
           (SELECT min(code) FROM products WHERE code = original_code) AS valid_code,
           (SELECT arg_min(code, list_position(runs, code)) FROM products
            WHERE list_contains(runs, code)) AS text_code,
           (SELECT min(code) FROM products
            WHERE contains(name, 'CONSULTA') AND contains(name, specialty)) AS specialty_code,
           (SELECT min(code) FROM products
            WHERE contains(name, 'CONSULTA') AND contains(name, only_specialty)) AS patient_code
    FROM visits
)
SELECT upload_id, row_no, specialty, original_code,
       coalesce(valid_code, text_code, specialty_code, patient_code, original_code)
           AS procedure_code,
       CASE WHEN valid_code IS NOT NULL THEN 'valid' WHEN text_code IS NOT NULL THEN 'text'
           WHEN specialty_code IS NOT NULL THEN 'specialty'
           WHEN patient_code IS NOT NULL THEN 'patient' ELSE 'unresolved' END AS method
FROM evidence
