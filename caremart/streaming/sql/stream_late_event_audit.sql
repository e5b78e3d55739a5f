SELECT recorded_at::DATE AS day, coalesce(contract_code, 0) AS contract_code, count(*) AS events,
       count(*) FILTER (arrived_at > recorded_at + INTERVAL 24 HOUR) AS late_events,
       count(*) FILTER (arrived_at > recorded_at + INTERVAL 168 HOUR) AS missed_events,
       max(arrived_at) AS last_arrived_at
FROM care_events LEFT JOIN encounters USING (encounter_id)
GROUP BY ALL
