WITH staffed AS (
    SELECT *, 'Principal' AS role, professional_id AS user_id FROM agenda_slots
    UNION ALL
    SELECT *, 'Especialista Asistente', assistant_id FROM agenda_slots
    WHERE assistant_id IS NOT NULL
)
SELECT slot_id, role, user_id, appointment_id, slot_at, fee_id,
       CASE WHEN calc_form = 'T' THEN 'Minutos' WHEN calc_form = 'V' THEN 'Valor'
            WHEN calc_form = 'P' THEN 'Porcentaje' WHEN fee_id IS NOT NULL THEN '-1'
       END AS pay_type,
       amount
FROM staffed
LEFT JOIN fee_versions AS f
    ON f.professional_id = user_id AND schedule_begin BETWEEN valid_from AND valid_to
QUALIFY row_number() OVER (PARTITION BY slot_id, role ORDER BY recorded_at DESC, fee_id DESC) = 1
