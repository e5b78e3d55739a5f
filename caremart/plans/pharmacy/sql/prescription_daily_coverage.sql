WITH {{prescription_documents}},
days AS (
    SELECT unnest(generate_series(min(prescribed_on), max(prescribed_on), INTERVAL 1 DAY))::DATE
        AS day
    FROM documents
)
SELECT day, count(prescription_no) AS documents, count(DISTINCT prescription_no) AS prescriptions
FROM days LEFT JOIN documents ON prescribed_on = day
GROUP BY day
