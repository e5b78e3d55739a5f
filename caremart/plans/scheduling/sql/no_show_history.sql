WITH {{appointment_outcomes}},
flagged AS (
    SELECT *, (lag(status, 1, 'Asistida') OVER patient = 'Asistida')::INT AS prev_attended,
           (lag(status, 1, '') OVER patient = 'Cancelada por usuario')::INT AS prev_cancelled
    FROM outcomes
    WINDOW patient AS (PARTITION BY patient_id ORDER BY appointment_at, appointment_id)
)
SELECT appointment_id, patient_id, status,
       CASE WHEN hour(appointment_at) BETWEEN 6 AND 8 THEN 'A'
            WHEN hour(appointment_at) BETWEEN 9 AND 14 THEN 'B'
            WHEN hour(appointment_at) BETWEEN 15 AND 19 THEN 'C' ELSE '-1' END AS time_band,
       (appointment_at::DATE - assigned_at::DATE)::INT AS lead_days,
       CASE is_telemedicine WHEN true THEN 'TELECONSULTA' WHEN false THEN 'PRESENCIAL' ELSE '-1' END
           AS modality,
       prev_attended, prev_cancelled,
       (sum(prev_attended) OVER patient)::BIGINT AS cum_attended,
       (sum(prev_cancelled) OVER patient)::BIGINT AS cum_cancelled,
       row_number() OVER patient AS visit_no,
       cum_attended / visit_no AS attended_rate, cum_cancelled / visit_no AS cancelled_rate
FROM flagged
WINDOW patient AS (PARTITION BY patient_id ORDER BY appointment_at, appointment_id)
