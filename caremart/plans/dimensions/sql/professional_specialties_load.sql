WITH {{record_views}}
SELECT user_id, document_type, document_number, full_name AS professional, code AS specialty_code,
       name AS specialty, bool_or(held.is_active IS TRUE) AS is_active,
       bool_or(list_contains(main_codes, code)) AS is_main
FROM (SELECT *, unnest(specialties) AS held FROM named_people)
JOIN code_lists ON kind = 'specialty' AND code = held.specialty_code
GROUP BY ALL
