SELECT patient_id, count(*) AS appointments, count(*) FILTER (status = 'Asistida') AS attended,
       count(*) FILTER (status = 'No asistida') AS missed,
       count(*) FILTER (status = 'Cancelada') AS cancelled, attended / count(*) AS attended_rate,
       max(appointment_at) AS last_appointment_at,
       last(status ORDER BY appointment_at, appointment_id) AS last_status
FROM appointments
GROUP BY patient_id
