WITH specialties(specialty, products, form) AS (VALUES
    ('neurology', ['890274', '890374', '890474'], 'HCC047'),
    ('physiatry', ['890264', '890364', '890464'], 'HCC088')
),
orders AS (
    SELECT encounter_id, specialty, sum(quantity) AS ordered, max(f.recorded_at) AS last_order_at
    FROM formulations AS f
    JOIN care_events USING (event_id)
    JOIN code_lists ON kind = 'product' AND code = product_code
    JOIN specialties ON list_contains(products, legal_code)
    GROUP BY ALL
)
SELECT encounter_id, specialty, coalesce(ordered, 0)::BIGINT AS ordered, last_order_at,
       (SELECT count(*) FROM care_events AS e
        JOIN code_lists ON kind = 'action' AND code = action_code
        WHERE e.patient_id = c.patient_id AND legal_code = c.form
          AND last_day(recorded_at) = last_day(c.started_at)
          AND (last_order_at IS NULL OR recorded_at > last_order_at)) AS visits
FROM (SELECT * FROM encounters, specialties WHERE class_code = 1) AS c
LEFT JOIN orders USING (encounter_id, specialty)
