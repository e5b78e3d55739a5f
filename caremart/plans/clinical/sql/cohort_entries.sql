-- Spark SQL. The patients of each cohort, with the events that qualify them within a window.
WITH listed_diagnoses AS (
    SELECT definition.cohort, listed.code AS diagnosis_code
    FROM {cohorts} AS definition, LATERAL split_codes(definition.diagnoses) AS listed
),
listed_drugs AS (
    SELECT definition.cohort, listed.code AS drug_code
    FROM {cohorts} AS definition, LATERAL split_codes(definition.drugs) AS listed
),
events AS (
    SELECT event_id, patient_id, recorded_at, diagnoses
    FROM {care_events}
    WHERE (:window_start IS NULL OR recorded_at >= CAST(:window_start AS TIMESTAMP_NTZ))
      AND (:window_end IS NULL OR recorded_at < CAST(:window_end AS TIMESTAMP_NTZ))
),
qualifying AS (
    SELECT cohort, event_id, patient_id, recorded_at
    FROM (SELECT *, explode(diagnoses.diagnosis_code) AS diagnosis_code FROM events)
    JOIN listed_diagnoses USING (diagnosis_code)
    UNION
    SELECT cohort, event_id, patient_id, events.recorded_at
    FROM {formulations}
    JOIN listed_drugs USING (drug_code)
    JOIN events USING (event_id)
)
SELECT cohort, patient_id, count(*) AS qualifying_events, min(recorded_at) AS entered_at
FROM qualifying
GROUP BY cohort, patient_id
