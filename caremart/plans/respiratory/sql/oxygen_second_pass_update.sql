WITH passes AS (
    SELECT event_id, patient_id, lower(care_plan) AS text,
           nullif(regexp_extract(text, '(?:^| )(?:o2|ox).+?[^0-9]([0-9]+ ?ho?r?a?s?)', 1), '')
               AS first_pass,
           coalesce(nullif(regexp_extract(text, '[0-9]+ ?ho?(?:ra?)?s?'), ''),
                    if(regexp_matches(text, 'sueño|noche|nocturno'), '12 horas', NULL))
               AS second_pass
    FROM care_events WHERE regexp_matches(text, 'o2|(^| )ox')
)
SELECT event_id, patient_id, coalesce(first_pass, second_pass) AS hours,
       CASE WHEN first_pass IS NOT NULL THEN 1 WHEN second_pass IS NOT NULL THEN 2 END
           AS found_in_pass
FROM passes
