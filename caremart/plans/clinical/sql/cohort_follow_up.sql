-- Spark SQL. What has happened to each member of a cohort since they entered it.
-- Events are counted per day first, and only those of the day of entry are looked at one by one.
-- A patient who has a third of all events is then no hot key.
WITH days AS (
    SELECT patient_id, date(recorded_at) AS day, count(*) AS events, max(recorded_at) AS last_at
    FROM {care_events}
    GROUP BY ALL
),
later_days AS (
    SELECT cohort, patient_id, qualifying_events, entered_at,
           sum(events) FILTER (WHERE day > date(entered_at)) AS on_later_days,
           max(last_at) AS last_event_at
    FROM {members} JOIN days USING (patient_id)
    GROUP BY ALL
),
entry_days AS (
    SELECT member.cohort, member.patient_id, count(*) AS on_entry_day
    FROM {members} AS member
    JOIN {care_events} AS event
      ON event.patient_id = member.patient_id AND date(event.recorded_at) = date(member.entered_at)
    WHERE event.recorded_at > member.entered_at
    GROUP BY ALL
)
SELECT cohort, patient_id, qualifying_events, entered_at,
       zeroifnull(on_later_days) + zeroifnull(on_entry_day) AS later_events, last_event_at
FROM later_days LEFT JOIN entry_days USING (cohort, patient_id)
UNION ALL
SELECT cohort, NULL, 0, NULL, 0, NULL
FROM {cohorts} ANTI JOIN (SELECT DISTINCT cohort FROM {members}) USING (cohort)
