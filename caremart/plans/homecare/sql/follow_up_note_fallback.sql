WITH candidates AS (
    SELECT encounter_id, max(event_id) FILTER (action_code = 405) AS by_phone,
           max(event_id) FILTER (action_code IN (98, 350, 394, 1048) AND specialty_code = 1)
               AS by_doctor
    FROM care_events WHERE note IS NOT NULL GROUP BY ALL
)
SELECT c.encounter_id,
       CASE event_id WHEN by_phone THEN 'phone' WHEN by_doctor THEN 'doctor' END AS origin,
       event_id, note
FROM encounters AS c
LEFT JOIN candidates USING (encounter_id)
LEFT JOIN care_events ON event_id = coalesce(by_phone, by_doctor)
WHERE class_code = 1
