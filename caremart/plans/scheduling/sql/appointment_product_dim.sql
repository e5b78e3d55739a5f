WITH listed AS (
    SELECT DISTINCT appointment_id, unnest(product_codes) AS product_code FROM appointments
)
SELECT a.appointment_id, coalesce(l.product_code, 0) AS product_code, c.name AS contract,
       p.name AS product, p.legal_code AS procedure_code, appointment_at
FROM appointments AS a
JOIN code_lists AS c ON c.kind = 'contract' AND c.code = a.contract_code
LEFT JOIN listed AS l ON l.appointment_id = a.appointment_id AND l.product_code IS NOT NULL
LEFT JOIN code_lists AS p ON p.kind = 'product' AND p.code = l.product_code
