WITH {{record_views}}
SELECT value_id, v.patient_id, encounter_id, event_id, v.recorded_at, v.item_code, name AS sign,
       TRY_CAST(trunc(value_number) AS INT) AS reading
FROM chart_values AS v
JOIN admitted_events USING (event_id)
JOIN code_lists ON kind = 'vital' AND code = v.item_code
WHERE section = 'vital' AND action_code IN (1004, 1013, 1023)
  AND regexp_matches(lower(name), 'talla|peso|p\.a\..*(sist|diast).lica|circunferencia.*abdominal')
