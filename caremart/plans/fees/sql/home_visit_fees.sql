WITH {{record_views}}
SELECT event_id, practitioner_id, e.recorded_at, coalesce(office_code, 0) AS office_code,
       coalesce(contract_code, 0) AS contract_code, fee_id,
       CASE WHEN calc_form = 'T' THEN 'Minutos' WHEN calc_form = 'V' THEN 'Valor'
            WHEN calc_form = 'P' THEN 'Porcentaje' WHEN fee_id IS NOT NULL THEN '-1'
       END AS pay_type,
       amount,
       (contract_code = 57 AND action_code NOT IN (255, 665)
        AND action_category IN ('physical', 'speech', 'occupational', 'respiratory')) IS TRUE
           AS copied
FROM admitted_events AS e
LEFT JOIN fee_versions AS f ON professional_id = practitioner_id AND f.is_active
    AND e.recorded_at BETWEEN valid_from AND valid_to
WHERE location_code IN (5, 77, 79, 81)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY f.recorded_at DESC, fee_id DESC) = 1
