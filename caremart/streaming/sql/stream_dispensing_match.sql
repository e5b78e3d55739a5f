SELECT DISTINCT formulation_id, detail_id, event_id, drug_code, quantity, dispensed,
       date_sub('minute', recorded_at, requested_at) AS delay_minutes
FROM formulations JOIN dispensations USING (event_id, drug_code)
WHERE drug_code <> 0 AND status IN ('DT', 'DP')
  AND requested_at BETWEEN recorded_at AND recorded_at + INTERVAL 30 DAY
