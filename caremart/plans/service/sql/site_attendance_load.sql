WITH {{workbook_rows}}
SELECT upload_id, row_no, col['sede'].text AS site, col['unidad'].text AS unit,
       coalesce(col['semana'], col['mes']).day AS period, col['atenciones'].whole AS visits,
       coalesce(col['capacidad_instalada'].whole, 0) AS capacity
FROM data_rows
WHERE folder = 'site_attendance' AND sheet_no = 0
QUALIFY row_number() OVER (PARTITION BY site, unit, period ORDER BY priority) = 1
