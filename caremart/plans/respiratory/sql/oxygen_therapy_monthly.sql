WITH {{record_views}},
programme AS (SELECT * FROM admitted_events WHERE contract_code = 8 AND plan_code = 10),
chart AS (
    SELECT e.patient_id, month,
           arg_max(value_text, (v.recorded_at, value_id)) FILTER (item_code = 2822) AS chart_hours,
           arg_max(value_text, (v.recorded_at, value_id)) FILTER (item_code = 2777) AS chart_device
    FROM programme AS e JOIN chart_values AS v USING (event_id)
    WHERE is_active AND section = 'monitoring' AND form_code = 1043 AND item_code IN (2822, 2777)
      AND value_text IS NOT NULL
    GROUP BY ALL
),
orders AS (
    SELECT patient_id, month, arg_max(annotations, (f.recorded_at, formulation_id)) AS ordered
    FROM programme JOIN formulations AS f USING (event_id)
    WHERE regexp_matches(lower(annotations), 'o2|(^| )ox')
    GROUP BY ALL
),
plans AS (
    SELECT patient_id, month, arg_max(care_plan, (recorded_at, event_id)) AS planned
    FROM programme WHERE regexp_matches(lower(care_plan), 'o2|(^| )ox')
    GROUP BY ALL
),
stated AS (
    SELECT patient_id, month, true AS seen, lower(coalesce(ordered, planned)) AS advice,
           coalesce(chart_hours, nullif(regexp_extract(advice, '[0-9]+ ?ho?(ra?)?s?'), ''),
                    if(regexp_matches(advice, 'sueño|noche|nocturno'), '12 horas', NULL)) AS hours,
           coalesce(chart_device, CASE
               WHEN advice LIKE '%concent%' THEN 'Concentrador'
               WHEN advice LIKE '%bala%' THEN 'Bala de oxigeno'
               WHEN advice LIKE '%termo%' THEN 'Termo productor de oxigeno' END) AS device
    FROM chart FULL JOIN orders USING (patient_id, month) FULL JOIN plans USING (patient_id, month)
),
grid AS (
    SELECT patient_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM stated GROUP BY patient_id
)
SELECT patient_id, month,
       coalesce(last_value(COLUMNS('hours|device') IGNORE NULLS) OVER earlier,
                last_value(COLUMNS('hours|device') IGNORE NULLS) OVER later),
       seen IS TRUE AS observed
FROM grid LEFT JOIN stated USING (patient_id, month)
WINDOW earlier AS (PARTITION BY patient_id ORDER BY month),
       later AS (PARTITION BY patient_id ORDER BY month DESC)
