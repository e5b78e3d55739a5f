WITH {{record_views}},
events AS (
    SELECT patient_id, month, event_id, recorded_at, destination_code, action_code,
           (SELECT value_text FROM chart_values AS v WHERE v.event_id = e.event_id
            AND section = 'custom' AND form_code = 168 AND item_code = 7
            ORDER BY value_id DESC LIMIT 1) AS gold,
           (SELECT regexp_full_match(value_text, '[ \t\r\n]*\d*[1-9]\d*[ \t\r\n]*')
            FROM chart_values AS v WHERE v.event_id = e.event_id
            AND section = 'custom' AND form_code = 168 AND item_code = 9
            ORDER BY value_id DESC LIMIT 1) AS exacerbation
    FROM admitted_events AS e
    WHERE contract_code = 8 AND plan_code = 10 AND patient_id <> 14
),
prevailing AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY patient_id, month ORDER BY
        (gold IS NULL)::INT + (exacerbation IS NULL)::INT + (destination_code IS NULL)::INT,
        recorded_at, event_id) = 1
),
grid AS (
    SELECT patient_id, min(recorded_at) FILTER (action_code = 330) AS entered_at,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM events GROUP BY patient_id
)
SELECT patient_id, month, event_id,
       coalesce(last_value(COLUMNS('gold|exacerbation') IGNORE NULLS) OVER earlier,
                last_value(COLUMNS('gold|exacerbation') IGNORE NULLS) OVER later),
       coalesce(last_value(destination_code IGNORE NULLS) OVER earlier,
                last_value(destination_code IGNORE NULLS) OVER later) AS destination_code,
       CASE WHEN date_trunc('month', entered_at) = month THEN entered_at END AS rehab_entry_at
FROM grid LEFT JOIN prevailing USING (patient_id, month)
WINDOW earlier AS (PARTITION BY patient_id ORDER BY month),
       later AS (PARTITION BY patient_id ORDER BY month DESC)
