SELECT event_id, patient_id, recorded_at, CASE
    WHEN recorded_at >= '2024-03-17' THEN 2
    WHEN recorded_at >= '2023-12-17' THEN if(arrived_at < '2024-04-01', 1, NULL)
    WHEN arrived_at < '2024-01-01' THEN 0
END AS load_no
FROM care_events
WHERE load_no IS NOT NULL
