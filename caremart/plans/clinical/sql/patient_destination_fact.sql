WITH {{record_views}}
SELECT value_id, event_id, e.patient_id, practitioner_id, e.recorded_at, specialty,
       d.name AS destination, v.form_code, v.item_code
FROM admitted_events AS e
JOIN chart_values AS v USING (event_id)
JOIN code_lists AS d ON d.kind = 'destination' AND d.code = e.destination_code
WHERE section = 'custom' AND action IS NOT NULL AND specialty IS NOT NULL
