WITH {{record_views}}
SELECT DISTINCT e.event_id, encounter_id, e.patient_id, document_number, e.recorded_at,
       contract_code, action, specialty, illness, care_plan,
       coalesce(value_text, concept, social_diagnosis) AS analysis
FROM admitted_events AS e
JOIN people ON user_id = e.patient_id
LEFT JOIN chart_values AS v ON v.event_id = e.event_id AND section = 'custom'
    AND (form_code IN (70, 53, 146, 110) AND item_code = 1 OR form_code = 293 AND item_code = 5)
WHERE contract_code IN (8, 44, 45, 46, 47) AND e.patient_id <> 14
  AND action IS NOT NULL AND specialty IS NOT NULL
