WITH {{record_views}}
SELECT DISTINCT event_id, diagnosis_code, encounter_id, admitted_id AS patient_id, document_number,
       contract_code, started_at, recorded_at, o.legal_code AS provider_code,
       TRY_CAST(regexp_extract(o.legal_code, '\d$') AS INT) AS branch, area.legal_code AS area_code
FROM admitted_events
JOIN known_diagnoses USING (event_id)
JOIN people ON user_id = admitted_id
JOIN code_lists AS o ON o.kind = 'office' AND o.code = office_code
JOIN code_lists AS home ON home.kind = 'place' AND home.code = place_code
JOIN code_lists AS area ON area.kind = 'place' AND area.code = home.parent_code
WHERE class_code = 1 AND office_code IN (1, 17)
