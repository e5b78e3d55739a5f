WITH {{record_views}},
programme AS (
    SELECT * FROM admitted_events WHERE contract_code = 8 AND plan_code = 10 AND patient_id <> 14
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM programme
)
SELECT p.patient_id, m.month, EXISTS (
    SELECT 1 FROM admitted_events AS e
    WHERE e.patient_id = p.patient_id AND e.contract_code IN (8, 44, 45, 46, 47)
      AND e.action_category IS DISTINCT FROM 'administrative'
      AND date_diff('month', e.month, m.month) BETWEEN 0 AND 2
)::INT AS active
FROM (SELECT DISTINCT patient_id FROM programme) AS p, months AS m
