WITH {{record_views}}
SELECT event_id, started_at, recorded_at, patient.full_name AS patient_name,
       author.full_name AS practitioner_name, specialty, name AS contract, action AS note_type, note
FROM admitted_events
JOIN named_people AS patient ON patient.user_id = patient_id
JOIN named_people AS author ON author.user_id = practitioner_id
JOIN code_lists ON kind = 'contract' AND code = contract_code
WHERE contract_code IN (57, 77, 91, 92, 101) AND note IS NOT NULL AND action ILIKE '%nota%'
  AND specialty IS NOT NULL
