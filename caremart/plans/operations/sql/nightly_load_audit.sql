WITH {{record_views}},
offered AS (
    SELECT 'people' AS feed, user_id AS id, true AS kept, NULL::TIMESTAMP AS moment FROM people
    UNION ALL
    SELECT 'encounters', encounter_id, true, started_at FROM encounters
    UNION ALL
    SELECT 'care_events', event_id, event_id IN (SELECT event_id FROM admitted_events), recorded_at
    FROM care_events
    UNION ALL
    SELECT 'formulations', formulation_id, event_id IN (SELECT event_id FROM admitted_events),
           recorded_at
    FROM formulations
    UNION ALL
    SELECT 'dispensations', detail_id, event_id IN (SELECT event_id FROM admitted_events),
           requested_at
    FROM dispensations
),
audit AS (
    SELECT feed, count(*) AS rows_read,
           count(*) - count(DISTINCT id) FILTER (kept) AS rows_rejected,
           (max(moment) FILTER (kept))::DATE AS data_date
    FROM offered
    GROUP BY feed
)
SELECT *, (max(data_date) OVER () - data_date)::INT AS days_behind FROM audit
