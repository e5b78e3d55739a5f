WITH cohorts(cohort, diagnosis_codes, drug_codes) AS (
    VALUES ('respiratory', [2, 4, 5, 7, 10, 14, 17, 18, 20, 21], [1255, 2695]),
           ('hypertension', [1, 11, 12, 22], []),
           ('diabetes', [3, 9, 13, 23], [1201]),
           ('watched_drugs', [], [1200, 1203]),
           ('pending', [], [])
),
coded_events AS (
    SELECT patient_id, recorded_at, [listed.diagnosis_code FOR listed IN diagnoses] AS diagnosed,
           ordered
    FROM care_events
    LEFT JOIN (SELECT event_id, list(drug_code) AS ordered FROM formulations GROUP BY ALL)
        USING (event_id)
),
members AS (
    SELECT cohort, patient_id, count(*) AS qualifying_events, min(recorded_at) AS entered_at
    FROM cohorts, coded_events
    WHERE list_has_any(diagnosed, diagnosis_codes) OR list_has_any(ordered, drug_codes)
    GROUP BY ALL
)
SELECT cohort, patient_id, coalesce(qualifying_events, 0) AS qualifying_events, entered_at,
       count(*) FILTER (recorded_at > entered_at) AS later_events,
       max(recorded_at) AS last_event_at
FROM cohorts LEFT JOIN members USING (cohort) LEFT JOIN care_events USING (patient_id)
GROUP BY ALL
