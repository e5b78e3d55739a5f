WITH {{record_views}},
events AS (SELECT * FROM admitted_events WHERE contract_code IN (76, 92) AND patient_id <> 14),
ordered AS (
    SELECT event_id, map_from_entries(list((item_code, sessions))) AS item
    FROM (
        SELECT event_id, item_code, arg_max(value_text, value_id) AS sessions FROM chart_values
        WHERE section = 'monitoring' AND form_code = 1036 AND item_code IN (2674, 2678, 2670, 2662)
          AND value_text IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
tallies AS (
    SELECT patient_id, month, action_category, sum(sessions)::BIGINT AS done,
           string_agg(name || ' (' || sessions || ')', ' - ' ORDER BY name)
               FILTER (name <> '') AS who
    FROM (
        SELECT patient_id, month, action_category, trim(full_name, E' \t\r\n') AS name,
               count(*) AS sessions
        FROM events LEFT JOIN named_people ON user_id = practitioner_id
        WHERE action_category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
delivered AS (
    SELECT patient_id, (month - INTERVAL 1 MONTH)::DATE AS month,
           map(list(action_category), list(done)) AS done,
           map(list(action_category), list(who)) AS who
    FROM tallies GROUP BY ALL
)
SELECT event_id, patient_id, recorded_at::DATE AS ordered_on,
       item[2674] AS physical_ordered, coalesce(done['physical'], 0) AS physical_done,
       who['physical'] AS physical_by,
       item[2678] AS speech_ordered, coalesce(done['speech'], 0) AS speech_done,
       who['speech'] AS speech_by,
       item[2670] AS occupational_ordered, coalesce(done['occupational'], 0) AS occupational_done,
       who['occupational'] AS occupational_by,
       item[2662] AS respiratory_ordered, coalesce(done['respiratory'], 0) AS respiratory_done,
       who['respiratory'] AS respiratory_by
FROM events JOIN ordered USING (event_id) LEFT JOIN delivered USING (patient_id, month)
WHERE action_category = 'history'
