-- Shorthands over the record system: events with their encounter, and their known diagnoses.
admitted_events AS (
    SELECT e.*, c.patient_id AS admitted_id, c.contract_code, c.plan_code, c.office_code,
           c.class_code, c.started_at, date_trunc('month', e.recorded_at)::DATE AS month,
           a.name AS action, a.category AS action_category, s.name AS specialty
    FROM care_events AS e
    JOIN encounters AS c USING (encounter_id)
    LEFT JOIN code_lists AS a ON a.kind = 'action' AND a.code = e.action_code
    LEFT JOIN code_lists AS s ON s.kind = 'specialty' AND s.code = e.specialty_code
),
known_diagnoses AS (
    SELECT event_id, d.code AS diagnosis_code, listed.is_principal, d.name AS diagnosis,
           d.legal_code, d.category, d.weight
    FROM (SELECT event_id, unnest(diagnoses) AS listed FROM care_events)
    JOIN code_lists AS d ON d.kind = 'diagnosis' AND d.code = listed.diagnosis_code
),
named_people AS (
    SELECT *, concat_ws(' ', given_name_1, given_name_2, family_name_1, family_name_2) AS full_name,
           [s.specialty_code FOR s IN specialties IF s.is_active AND s.is_principal] AS main_codes
    FROM people
)
