SELECT encounter_id, class_code, contract_code, plan_code, started_at, discharged_at,
       count(event_id) AS event_count, min(recorded_at) AS first_event_at,
       max(recorded_at) AS last_event_at
FROM encounters LEFT JOIN care_events USING (encounter_id)
GROUP BY ALL
