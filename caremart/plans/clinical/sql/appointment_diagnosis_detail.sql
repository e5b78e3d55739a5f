WITH {{record_views}}
SELECT appointment_id, diagnosis_code, encounter_id, patient_id,
       max(recorded_at) AS last_recorded_at
FROM appointments
JOIN admitted_events AS e USING (encounter_id, patient_id)
JOIN known_diagnoses AS d ON d.event_id = e.event_id
WHERE slot_id IN (SELECT slot_id FROM agenda_slots)
GROUP BY ALL
