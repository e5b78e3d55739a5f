WITH {{record_views}}
SELECT event_id, patient_id, practitioner_id, recorded_at, action_code, specialty, diagnosis_code,
       legal_code, is_principal
FROM admitted_events JOIN known_diagnoses USING (event_id)
WHERE action IS NOT NULL AND specialty IS NOT NULL
