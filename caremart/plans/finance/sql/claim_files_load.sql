WITH {{delimited_lines}}
SELECT DISTINCT pos[0].text AS invoice,
       nullif(left(CASE WHEN regexp_full_match(pos[1].text, '\d([.,]\d{1,11})?E\+11')
           THEN rpad(regexp_replace(pos[1].text, '[.,]|E.*', '', 'g'), 12, '0')::BIGINT::VARCHAR
           ELSE pos[1].text END, -2), '') AS provider_code,
       pos[2].text AS document_type, pos[3].text AS document_number, pos[4].day AS visit_date,
       pos[6].text AS procedure_code, pos[7].text AS purpose, pos[9].text AS diagnosis,
       pos[13].text AS diagnosis_type
FROM file_lines
WHERE folder = 'claims' AND width = 17
