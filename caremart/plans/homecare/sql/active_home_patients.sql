WITH assessments AS (
    SELECT * FROM care_events
    WHERE action_code = 83 AND event_id IN (
        SELECT event_id FROM chart_values
        WHERE section = 'custom' AND form_code IN (52, 54) AND item_code = 1
          AND value_number IN (1759, 1760, 2006, 2007, 2009))
),
admissions AS (
    SELECT c.*, (
        SELECT max(event_id) FROM assessments AS v
        WHERE v.patient_id = c.patient_id AND recorded_at::DATE <= last_day(c.started_at)
    ) AS visit_id
    FROM encounters AS c JOIN code_lists ON kind = 'plan' AND code = plan_code
    WHERE class_code = 1
      AND (name ILIKE '%pos %' OR name ILIKE '%pac%' OR name ILIKE '%acueducto%')
)
SELECT a.encounter_id, date_trunc('month', started_at)::DATE AS month, a.patient_id, started_at,
       visit_id, coalesce(own.name, sent.name) AS destination,
       (SELECT string_agg(DISTINCT p.name, ',' ORDER BY p.name)
        FROM care_events AS e JOIN formulations USING (event_id)
        JOIN code_lists AS p ON p.kind = 'product' AND p.code = product_code
        WHERE e.encounter_id = a.encounter_id AND p.name ILIKE '%consulta%') AS referrals
FROM admissions AS a
JOIN assessments AS v ON v.event_id = visit_id
LEFT JOIN code_lists AS own ON own.kind = 'destination' AND own.code = a.destination_code
LEFT JOIN code_lists AS sent ON sent.kind = 'destination' AND sent.code = v.destination_code
WHERE destination ILIKE 'domicilio%' OR destination ILIKE 'ingre%'
QUALIFY row_number() OVER (PARTITION BY a.patient_id, started_at ORDER BY a.encounter_id) = 1
