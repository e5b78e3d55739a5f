WITH {{workbook_rows}},
staff AS (
    SELECT *, coalesce(col['identific'], col['cedula'], col['documento']).id AS document_number,
           if(sheet_no >= 2, replace(col['cargo'].text, '-', ''), col['cargo'].text) AS job,
           lower(coalesce(col['unidad'], col['area']).text) AS department,
           coalesce(col['fecha_retiro'], col['fecha_de_retiro']).day AS left_on
    FROM data_rows WHERE folder = 'payroll' AND sheet_no <= 3
)
SELECT upload_id, sheet_no, row_no, if(sheet_no < 2, 'MAIN', 'AFFILIATE') AS organisation,
       if(sheet_no IN (0, 2), 'Activos', 'Retirados') AS status,
       coalesce(col['tipo_id'].text, 'CC') AS document_type, document_number,
       coalesce(coalesce(col['empleado'], col['nombre']).text, 'S/D') AS employee,
       CASE WHEN job IS NULL THEN 'S/D'
            WHEN job LIKE '%-%' THEN trim(split_part(job, '-', 1), E' \t\r\n')
            ELSE 'No reporta' END AS role_level,
       coalesce(trim(job[instr(job, '-') + 1:], E' \t\r\n'), 'S/D') AS role,
       coalesce(coalesce(col['sucursal'], col['sede']).text, 'S/D') AS branch, CASE
           WHEN regexp_matches(department, 'cultura|talento') THEN 'CULTURA Y TALENTO HUMANO'
           WHEN department LIKE '%financier%' THEN 'VICEPRESIDENCIA FINANCIERA'
           WHEN regexp_matches(department, 'tecno|calidad') THEN 'TECNOLOGÍA'
           WHEN department LIKE '%comercial%' THEN 'VICEPRESIDENCIA DE NEGOCIOS'
           WHEN department LIKE '%gerencia general%' THEN 'UNIDAD ADMINISTRATIVA'
           ELSE coalesce(upper(department), 'S/D')
       END AS unit,
       coalesce(coalesce(col['fecha_ingreso'], col['fecha_de_ingreso_mda']).day, left_on)
           AS joined_on,
       left_on
FROM staff
WHERE document_number IS NOT NULL
