WITH slots AS (
    SELECT s.slot_id, schedule_begin, coalesce(s.appointment_id, 0) AS appointment_id,
           coalesce(contract_code, 0) AS contract_code,
           [code FOR code IN product_codes IF code IS NOT NULL] AS products,
           [code FOR code IN exam_codes IF code IS NOT NULL] AS exams
    FROM agenda_slots AS s LEFT JOIN appointments AS a ON a.appointment_id = s.appointment_id
)
SELECT 'product' AS detail, * EXCLUDE (products, exams),
       unnest(if(len(products) > 0, products, [0])) AS code
FROM slots
UNION ALL
SELECT 'exam', * EXCLUDE (products, exams), unnest(exams) FROM slots
