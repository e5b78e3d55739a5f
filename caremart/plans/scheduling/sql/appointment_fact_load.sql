WITH {{record_views}},
first_codes AS (
    SELECT appointment_id, arg_min(legal_code, n) AS legal_code
    FROM appointments, unnest(product_codes) WITH ORDINALITY AS listed(product_code, n)
    JOIN code_lists ON kind = 'product' AND code = product_code AND legal_code IS NOT NULL
    GROUP BY ALL
),
main_specialty AS (
    SELECT user_id, max(name) AS specialty
    FROM named_people JOIN code_lists ON kind = 'specialty' AND list_contains(main_codes, code)
    GROUP BY ALL
)
SELECT a.appointment_id, a.patient_id, s.professional_id,
       trim(upper(concat_ws(' ', p.family_name_1, p.family_name_2, p.given_name_1, p.given_name_2)),
            E' \t\r\n') AS professional,
       trim(upper(m.specialty), E' \t\r\n') AS specialty,
       trim(upper(o.name), E' \t\r\n') AS office,
       x.name AS exam, c.name AS contract, c.category AS insurer, a.status, a.appointment_at,
       a.assigned_at, coalesce(a.desired_at, a.appointment_at) AS desired_at,
       e.recorded_at AS attended_at,
       floor(epoch(a.appointment_at - a.assigned_at) / 86400)::INT AS wait_days,
       floor(epoch(coalesce(a.desired_at, a.appointment_at) - a.assigned_at) / 86400)::INT
           AS desired_wait_days,
       nullif(regexp_extract(trim(upper(f.legal_code), E' \t\r\n'), '^[0-9]+[0-9A-Z_]'), '')
           AS procedure_code
FROM appointments AS a
JOIN agenda_slots AS s USING (slot_id)
JOIN people AS patient ON patient.user_id = a.patient_id
JOIN people AS p ON p.user_id = s.professional_id
JOIN code_lists AS o ON o.kind = 'office' AND o.code = s.office_code
JOIN code_lists AS x ON x.kind = 'exam' AND x.code = a.exam_code
JOIN code_lists AS c ON c.kind = 'contract' AND c.code = a.contract_code
LEFT JOIN main_specialty AS m ON m.user_id = p.user_id
LEFT JOIN care_events AS e ON e.event_id = a.event_id
LEFT JOIN first_codes AS f ON f.appointment_id = a.appointment_id
