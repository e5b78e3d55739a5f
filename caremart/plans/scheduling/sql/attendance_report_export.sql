WITH {{record_views}},
procedures AS (
    SELECT appointment_id, string_agg(legal_code, ',' ORDER BY n) AS procedure_codes
    FROM appointments, unnest(product_codes) WITH ORDINALITY AS listed(product_code, n)
    JOIN code_lists ON kind = 'product' AND code = product_code
    GROUP BY ALL
)
SELECT a.appointment_id, date_trunc('month', appointment_at)::DATE AS month, o.name AS office,
       coalesce(document_number, '') AS document_number, full_name AS patient_name,
       trunc(epoch(date_trunc('hour', appointment_at) - birth_date::TIMESTAMP) / 3600 / 8766)::INT
           AS age,
       status, appointment_at,
       slot_minutes * (SELECT count(*) FROM agenda_slots WHERE appointment_id = a.appointment_id)
           AS minutes,
       procedure_codes
FROM appointments AS a
JOIN agenda_slots AS s USING (slot_id)
JOIN named_people ON user_id = patient_id
JOIN code_lists AS o ON o.kind = 'office' AND o.code = s.office_code
LEFT JOIN procedures ON procedures.appointment_id = a.appointment_id
