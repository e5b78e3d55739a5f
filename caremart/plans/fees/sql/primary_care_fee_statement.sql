WITH {{workbook_rows}},
visits AS (
    SELECT upload_id, row_no, split_part(file_name, '_', 1) AS site,
           col['fechainiciocita'].day AS visit_date,
           regexp_replace(lower(col['profesional'].text), '[ \t\r\n]+', ' ', 'g') AS name
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0
    QUALIFY row_number() OVER (
        PARTITION BY site, col['id'].id, col['fecha_solicitud_cita'].day ORDER BY priority) = 1
),
professionals AS (
    SELECT user_id, document_number, trim(regexp_replace(
        lower(concat_ws(' ', given_name_1, given_name_2, family_name_1, family_name_2)),
        '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM people
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY user_id) = 1
),
{{contractor_rates}},
rates AS (
    SELECT col['id'].id AS document_number,
           if(col['unidad_de_negocio'].text ILIKE '%domiciliaria%', 'Valor', 'Minutos') AS pay_type,
           rate::DOUBLE / if(pay_type = 'Valor', 1, 60) AS rate
    FROM contractor_rates
    QUALIFY row_number() OVER (
        PARTITION BY col['id'].id ORDER BY col['inicio_contrato'].day DESC NULLS LAST, priority) = 1
),
employment AS (
    SELECT coalesce(col['identific'], col['cedula'], col['documento']).id AS document_number,
           coalesce(col['fecha_ingreso'], col['fecha_de_ingreso_mda']).day AS joined_on,
           coalesce(col['fecha_retiro'], col['fecha_de_retiro']).day AS left_on
    FROM data_rows WHERE folder = 'payroll' AND sheet_no <= 3
)
SELECT upload_id, row_no, site, visit_date, user_id AS professional_id, pay_type, rate,
       (SELECT max(if(visit_date BETWEEN joined_on AND coalesce(left_on, visit_date), 'SI', 'NO'))
        FROM employment AS e
        WHERE e.document_number = p.document_number AND joined_on IS NOT NULL) AS on_payroll
FROM visits
LEFT JOIN professionals AS p USING (name)
LEFT JOIN rates ON rates.document_number = p.document_number
WHERE visit_date >= '2023-07-01'
