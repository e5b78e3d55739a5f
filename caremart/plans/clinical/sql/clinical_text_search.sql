WITH texts AS (
    SELECT source, event_id AS record_id, event_id, text
    FROM care_events
    UNPIVOT (text FOR source IN (illness, care_plan, concept, social_diagnosis, note))
    UNION ALL
    SELECT 'annotations', formulation_id, event_id, annotations FROM formulations
)
SELECT source, record_id, pattern_no, event_id
FROM texts JOIN (
    VALUES (1, '.*o2.*'), (2, '.* ox.*'), (3, 'ox.*'),
           (4, '.*[0-9].l.*[i-t].*[^0-9].*[0-9].h[o-s].*')
) AS patterns(pattern_no, pattern) ON regexp_full_match(lower(text), pattern, 's')
