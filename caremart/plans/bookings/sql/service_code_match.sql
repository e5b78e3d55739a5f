WITH {{workbook_rows}},
bookings AS (
    SELECT upload_id, row_no,
           translate(upper(col['servicio'].text), 'ÁÉÍÓÚ', 'AEIOU') AS wording,
           nullif(trim(string_split(wording, ':')[1], E' \t\r\n'), '') AS service,
           translate(upper(col['tipoconsulta'].text), 'ÁÉÍÓÚ', 'AEIOU') AS visit_type,
           translate(upper(col['cups'].text), 'ÁÉÍÓÚ', 'AEIOU') AS typed_code
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0
),
products AS (
    SELECT translate(upper(name), 'ÁÉÍÓÚ', 'AEIOU') AS name, legal_code
    FROM code_lists WHERE kind = 'product' AND category = 'service'
),
proposals AS (
    SELECT upload_id, row_no, [
        nullif(regexp_extract(typed_code, '^[0-9]+[0-9A-Z_]'), ''),
        CASE WHEN regexp_matches(service, 'VEJEZ|ADULTEZ|JUVENTUD|INFANCIA|ENFERMERIA')
                 THEN '890305'
             WHEN service LIKE '%MEGA%' THEN '890301'
             WHEN service LIKE '%TRABAJO SOCIAL%' THEN '890309' END,
        (SELECT min(legal_code) FROM products
         WHERE contains(name, service) AND contains(name, visit_type)),
        (SELECT min(legal_code) FROM products WHERE contains(name, service))
    ] AS codes
    FROM bookings
)
SELECT upload_id, row_no,
       ['given', 'keyword', 'service_and_type', 'service'][
           list_position([code IS NOT NULL FOR code IN codes], true)] AS method,
       list_any_value(codes) AS procedure_code
FROM proposals
