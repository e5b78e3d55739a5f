WITH {{record_views}},
cohorts AS (
    SELECT DISTINCT encounter_id, CASE
        WHEN legal_code[1:3] IN ('I10', 'I11', 'I12', 'I13', 'I15') THEN 'hypertension'
        WHEN legal_code[1:3] IN ('E10', 'E11', 'E12', 'E13', 'E14') THEN 'diabetes'
    END AS cohort
    FROM care_events JOIN known_diagnoses USING (event_id)
),
orders AS (
    SELECT encounter_id,
           list(coalesce(p.name, d.name) ORDER BY f.recorded_at, formulation_id) AS names
    FROM formulations AS f
    JOIN care_events USING (event_id)
    LEFT JOIN code_lists AS p ON p.kind = 'product' AND p.code = product_code
    LEFT JOIN code_lists AS d ON d.kind = 'drug' AND d.code = drug_code
    WHERE coalesce(p.name, d.name) IS NOT NULL
    GROUP BY ALL
)
SELECT encounter_id, cohort, names[1] AS order_1, names[2] AS order_2, names[3] AS order_3,
       len(names) AS order_count
FROM cohorts JOIN orders USING (encounter_id)
WHERE cohort IS NOT NULL
