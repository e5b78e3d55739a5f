WITH {{appointment_outcomes}}
SELECT appointment_id, patient_id, status, count(*) OVER earlier + 1 AS visit_no,
       count(*) FILTER (status = 'Asistida') OVER earlier + 1 AS cum_attended,
       count(*) FILTER (status = 'Cancelada por usuario') OVER earlier AS cum_cancelled,
       1 + (appointment_at >= '2023-06-16')::INT + (appointment_at >= '2023-12-17')::INT AS run_no
FROM outcomes
WINDOW earlier AS (PARTITION BY patient_id ORDER BY appointment_at, appointment_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
