WITH {{record_views}}
SELECT patient_id, month,
       coalesce(max(legal_code) FILTER (is_principal), max(legal_code)) AS principal_code,
       count(DISTINCT diagnosis) AS diagnosis_count,
       string_agg(DISTINCT diagnosis, '~' ORDER BY diagnosis) AS diagnosis_names
FROM admitted_events JOIN known_diagnoses USING (event_id)
WHERE contract_code = 8 AND plan_code = 10 AND patient_id <> 14
  AND category = 'Respiratorios' AND weight IS NOT NULL
GROUP BY ALL
