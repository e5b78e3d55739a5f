WITH {{record_views}}
SELECT value_id, CASE
    WHEN section = 'scale' AND (
        form_code = 11 AND item_code BETWEEN 1 AND 10 OR form_code = 12 AND item_code = 1
        OR form_code = 58 AND item_code BETWEEN 1 AND 8) THEN 'scale_answers'
    WHEN section = 'monitoring' AND (
        form_code = 1044 AND item_code BETWEEN 2780 AND 2844
        OR form_code IN (1036, 1037) AND item_code IN (2650, 2666)) THEN 'monitoring'
    WHEN section = 'custom' AND (
        form_code IN (292, 293, 301, 302, 304, 375) AND item_code = 1
        OR form_code = 293 AND item_code IN (3, 4) OR form_code = 374 AND item_code BETWEEN 1 AND 9
        OR form_code = 303 AND item_code IN (1, 2)
        OR form_code = 290 AND (item_code BETWEEN 12 AND 18 OR item_code = 24)) THEN 'schemes'
    WHEN section = 'custom' AND (form_code = 179 OR form_code = 168 AND item_code = 7)
        THEN 'custom_activities'
END AS target, admitted_id AS patient_id, encounter_id, event_id, e.recorded_at, form_code,
    item_code, value_text, value_number
FROM chart_values JOIN admitted_events AS e USING (event_id)
WHERE target IS NOT NULL
