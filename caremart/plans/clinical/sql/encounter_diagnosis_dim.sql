WITH {{record_views}},
per_event AS (
    SELECT encounter_id, diagnosis_code, admitted_id, diagnosis, recorded_at, event_id,
           bool_or(is_principal IS TRUE) AS is_principal
    FROM admitted_events JOIN known_diagnoses USING (event_id)
    GROUP BY ALL
)
SELECT encounter_id, diagnosis_code, code AS chapter_code, admitted_id AS patient_id, diagnosis,
       recorded_at, is_principal, if(is_principal, category, 'NA') AS chapter
FROM per_event JOIN code_lists ON kind = 'chapter' AND upper(name) = diagnosis
QUALIFY rank() OVER (
    PARTITION BY encounter_id, diagnosis_code ORDER BY recorded_at DESC, event_id DESC) = 1
