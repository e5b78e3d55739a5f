WITH {{workbook_rows}},
leavers AS (
    SELECT col['fecha_de_retiro'].day AS left_on,
           upper(coalesce(col['tipo_de_contratacion'].text, '')) AS contract_type,
           upper(coalesce(col['sede'].text, '')) AS place,
           upper(coalesce(col['unidad_area'].text, '')) AS area,
           upper(coalesce(col['funcion'].text, '')) AS job,
           upper(coalesce(col['motivo_de_retiro'], col['tipo_de_desvinculacion']).text) AS motive
    FROM data_rows WHERE folder = 'leavers' AND sheet_no = 0
)
SELECT left_on, contract_type,
       CASE WHEN place LIKE '%ADMIN%' THEN 'ADMINISTRATIVA'
            WHEN place LIKE '%TRABAJO EN%' THEN 'TRABAJO EN CASA' ELSE place END AS site,
       CASE WHEN area LIKE '%DOMICILIARIA%' THEN 'UNIDAD DOMICILIARIA'
            WHEN area LIKE '%ESPECIALIZADA%' THEN 'UNIDAD ESPECIALIZADA'
            WHEN area LIKE '%FINANCIERA%' THEN 'FINANCIERA Y ADMINISTRATIVA'
            WHEN area LIKE '%PRIMARIA%' THEN 'UNIDAD PRIMARIA'
            WHEN area LIKE '%TECNOLOG%' THEN 'TECNOLOGÍA' ELSE area END AS unit,
       if(job LIKE '%-%', trim(split_part(job, '-', 1), E' \t\r\n'), 'NO REPORTA') AS role_level,
       trim(job[instr(job, '-') + 1:], E' \t\r\n') AS role,
       coalesce(motive, 'NO REPORTA') AS reason, count(*) AS departures
FROM leavers
WHERE left_on IS NOT NULL
GROUP BY ALL
