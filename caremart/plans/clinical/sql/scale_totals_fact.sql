WITH {{record_views}}
SELECT event_id, e.patient_id, e.recorded_at, count(*) AS answers, sum(value_number) AS total,
       [d.diagnosis_code FOR d IN diagnoses IF d.is_principal AND d.diagnosis_code IS NOT NULL][1]
           AS diagnosis_code
FROM admitted_events AS e JOIN chart_values USING (event_id)
WHERE section = 'scale' AND form_code = 11 AND action IS NOT NULL AND specialty IS NOT NULL
GROUP BY ALL
