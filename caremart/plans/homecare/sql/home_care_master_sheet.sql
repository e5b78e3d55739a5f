WITH {{record_views}},
admissions AS (
    SELECT encounter_id, date_trunc('month', started_at)::DATE AS month, patient_id,
           CASE WHEN birth_date <= started_at
               THEN date_diff('hour', birth_date::TIMESTAMP, started_at) // 8766 // 5 * 5
           END AS band,
           (SELECT max(event_id) FROM care_events AS e
            WHERE e.patient_id = c.patient_id AND action_code = 83
              AND recorded_at::DATE <= last_day(c.started_at)) AS visit_id
    FROM encounters AS c JOIN people ON user_id = patient_id
    WHERE class_code = 1 AND encounter_id IN (
        SELECT encounter_id FROM care_events WHERE action_code NOT IN (98, 313, 380, 585, 783))
),
conditions AS (
    SELECT event_id AS visit_id, bool_or(legal_code BETWEEN 'I10' AND 'I15') AS hypertension,
           bool_or(legal_code BETWEEN 'E10' AND 'E14') AS diabetes,
           bool_or(legal_code LIKE 'N18%') AS kidney
    FROM known_diagnoses GROUP BY ALL
),
services AS (
    PIVOT (
        SELECT encounter_id, legal_code, a.ordered, a.done
        FROM (SELECT encounter_id, unnest(activities) AS a FROM encounters)
        JOIN code_lists ON kind = 'product' AND code = a.product_code
        WHERE a.is_active
    )
    ON legal_code IN (
        '89010502' AS day, '89010503' AS night, '870111' AS physical, '870112' AS respiratory)
    USING sum(ordered) AS ordered, sum(done) AS done
)
SELECT encounter_id, month, row_number() OVER (PARTITION BY month ORDER BY encounter_id) AS line_no,
       patient_id, band || '-' || (band + 4) AS age_band, visit_id,
       (SELECT sum(value_number) FROM chart_values
        WHERE event_id = visit_id AND section = 'scale' AND form_code = 11) AS barthel,
       coalesce(COLUMNS('hypertension|diabetes|kidney'), false),
       coalesce(COLUMNS('_ordered|_done'), 0)::BIGINT
FROM admissions LEFT JOIN conditions USING (visit_id) LEFT JOIN services USING (encounter_id)
