WITH {{record_views}},
lines AS (
    SELECT DISTINCT *, date_trunc('month', requested_at)::DATE AS month
    FROM dispensations WHERE status <> 'RE'
),
periods AS (
    SELECT DISTINCT month, month + INTERVAL 1 MONTH AS closes,
           [month - n::INT FOR n IN range(7) IF isodow(month - n::INT) <= 5][3] - 1 AS opens
    FROM lines
)
SELECT detail_id, formulation_id, l.month, handed.admitted_id AS patient_id, given.name AS drug,
       quantity AS prescribed, dispensed, f.recorded_at AS prescribed_at, requested_at
FROM lines AS l
JOIN periods USING (month)
JOIN admitted_events AS handed ON handed.event_id = l.event_id
JOIN care_events AS written ON written.encounter_id = handed.encounter_id
JOIN formulations AS f ON f.event_id = written.event_id
JOIN code_lists AS given ON given.kind = 'drug' AND given.code = l.drug_code
JOIN code_lists AS asked ON asked.kind = 'drug' AND asked.code = f.drug_code
WHERE handed.contract_code IN (44, 45, 46, 47) AND NOT is_suspended
  AND given.parent_code = asked.parent_code AND f.recorded_at BETWEEN opens AND closes
