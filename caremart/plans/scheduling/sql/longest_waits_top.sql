SELECT *, rank() OVER (ORDER BY wait_days DESC) AS wait_rank
FROM (
    SELECT appointment_id, patient_id, (appointment_at::DATE - assigned_at::DATE)::INT AS wait_days
    FROM appointments WHERE assigned_at IS NOT NULL
)
QUALIFY wait_rank <= 100
