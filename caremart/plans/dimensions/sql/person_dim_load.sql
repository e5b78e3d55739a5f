WITH {{record_views}}
SELECT user_id, document_type, document_number,
       concat(given_name_1, ' ', given_name_2, ' ', family_name_1, ' ', family_name_2) AS full_name,
       sex, birth_date, p.name AS place, coalesce(s.code, 0) AS specialty_code, s.name AS specialty
FROM named_people
LEFT JOIN code_lists AS p ON p.kind = 'place' AND p.code = place_code
LEFT JOIN code_lists AS s ON s.kind = 'specialty' AND list_contains(main_codes, s.code)
WHERE document_type <> 'NIT'
QUALIFY row_number() OVER (
    PARTITION BY document_number ORDER BY s.name DESC NULLS LAST, user_id, s.code) = 1
