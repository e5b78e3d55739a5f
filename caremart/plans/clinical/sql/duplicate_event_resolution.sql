SELECT event_id, encounter_id, patient_id, recorded_at, destination_code,
       count(*) OVER (PARTITION BY encounter_id, patient_id, recorded_at) AS group_size
FROM care_events
QUALIFY group_size = 1 OR destination_code IS NOT NULL
