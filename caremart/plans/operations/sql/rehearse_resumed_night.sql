WITH {{record_views}},
offered AS (
    SELECT 'dim_person' AS target, user_id AS id, true AS kept, 1 AS run_no FROM people
    UNION ALL
    SELECT 'fact_encounter', encounter_id, true, 1 FROM encounters
    UNION ALL
    SELECT 'fact_event', event_id, event_id IN (SELECT event_id FROM admitted_events), 2
    FROM care_events
    UNION ALL
    SELECT 'fact_formulation', formulation_id, event_id IN (SELECT event_id FROM admitted_events), 2
    FROM formulations
    UNION ALL
    SELECT 'fact_dispensing', detail_id, event_id IN (SELECT event_id FROM admitted_events), 2
    FROM dispensations
)
SELECT target, count(DISTINCT id) FILTER (kept) AS stored_rows,
       count(*) - stored_rows AS skipped_rows, min(id) FILTER (kept) AS min_id,
       max(id) FILTER (kept) AS max_id, run_no AS finished_in_run
FROM offered
GROUP BY target, run_no
