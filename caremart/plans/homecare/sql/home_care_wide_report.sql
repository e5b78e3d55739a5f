WITH latest AS (
    SELECT * FROM chart_values
    WHERE section <> 'vital'
       OR event_id IN (SELECT event_id FROM care_events WHERE action_code IN (1004, 1013, 1023))
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, section, if(section = 'vital', 0, form_code), item_code
        ORDER BY recorded_at DESC, value_id DESC) = 1
),
vitals AS (
    SELECT patient_id, map_from_entries(list((item_code, TRY_CAST(trunc(value_number) AS INT))))
        AS vital
    FROM latest WHERE section = 'vital' GROUP BY ALL
),
texts AS (
    SELECT patient_id, map_from_entries(list((section || form_code, value_text))) AS text
    FROM latest WHERE item_code = 1 GROUP BY ALL
),
barthel AS (
    SELECT patient_id, sum(trunc(value_number)) AS barthel FROM latest
    WHERE section = 'scale' AND form_code = 11 AND item_code BETWEEN 1 AND 10
    GROUP BY ALL HAVING count(value_number) = 10
),
referred AS (
    SELECT encounter_id, last(value_text ORDER BY event_id, value_id) AS specialist_visits
    FROM chart_values JOIN care_events USING (event_id)
    WHERE section = 'monitoring' AND form_code IN (1036, 1037) AND item_code = 2650
    GROUP BY ALL
)
SELECT encounter_id, patient_id, document_number, vital[1] AS height, vital[2] AS weight,
       vital[3] AS systolic, vital[4] AS diastolic, vital[5] AS waist,
       coalesce(text['custom375'], '') AS admitted_on,
       coalesce(text['custom301'], '') AS appearance,
       coalesce(text['scale12'], 'Seleccione') AS karnofsky, barthel, specialist_visits
FROM encounters
JOIN people ON user_id = patient_id
LEFT JOIN vitals USING (patient_id)
LEFT JOIN texts USING (patient_id)
LEFT JOIN barthel USING (patient_id)
LEFT JOIN referred USING (encounter_id)
WHERE class_code = 1 AND discharged_at IS NULL AND office_code IN (1, 17)
  AND (contract_code BETWEEN 76 AND 84 OR contract_code IN (88, 92))
