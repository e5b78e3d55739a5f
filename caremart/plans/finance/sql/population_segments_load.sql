WITH {{delimited_lines}},
{{month_names}}
SELECT file_id, file_name[1:3] AS level,
       make_date(TRY_CAST(regexp_extract(col['anio'].text, '^\d{4}$') AS INT), month_no, 1)
           AS month,
       col['departamento'].text AS department, col['municipio'].text AS town,
       col['administradora'].text AS insurer, col['cantidad'].whole AS insured
FROM records LEFT JOIN month_names ON month_name = lower(col['mes'].text)
WHERE folder = 'segments' AND regexp_full_match(file_name, '(dep|mun)_.*\.csv')
