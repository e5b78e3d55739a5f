-- Spark SQL. The events and patients of each practitioner under some contracts within a window.
SELECT event.practitioner_id,
       count(*) AS events,
       count(DISTINCT event.patient_id) AS patients
FROM {care_events} AS event
JOIN {encounters} AS encounter ON encounter.encounter_id = event.encounter_id
WHERE array_contains(:contracts, encounter.contract_code)
  AND event.practitioner_id IS NOT NULL
  AND (:window_start IS NULL OR event.recorded_at >= CAST(:window_start AS TIMESTAMP_NTZ))
  AND (:window_end IS NULL OR event.recorded_at < CAST(:window_end AS TIMESTAMP_NTZ))
GROUP BY event.practitioner_id
