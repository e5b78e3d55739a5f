WITH {{record_views}},
flags AS (
    SELECT patient_id, month,
        bool_or(contract_code = 8 AND plan_code IS NOT DISTINCT FROM 10) AS in_programme,
        bool_or(action_category IS DISTINCT FROM 'administrative') AS consulted
    FROM admitted_events
    WHERE contract_code IN (8, 44, 45, 46, 47) AND patient_id <> 14
    GROUP BY ALL
),
last_visits AS (
    SELECT patient_id, date_trunc('month', recorded_at)::DATE AS month, event_id AS visit_id,
        recorded_at::DATE AS visit_on
    FROM care_events
    WHERE action_code = 83
    QUALIFY row_number() OVER (PARTITION BY patient_id, month ORDER BY event_id DESC) = 1
)
SELECT patient_id, month, coalesce(in_programme, false) AS in_programme,
    coalesce(consulted, false) AS consulted, visit_id, visit_on, (
        SELECT sum(value_number) FROM chart_values
        WHERE event_id = visit_id AND section = 'scale' AND form_code = 11
    ) AS barthel
FROM flags FULL JOIN last_visits USING (patient_id, month)
