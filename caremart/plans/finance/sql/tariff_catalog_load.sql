WITH {{workbook_rows}}
SELECT upload_id, sheet_no, row_no, if(sheet_name = 'TARIFAS OPS', 'OPS', 'Nómina') AS hiring,
       coalesce(col['funcion'], col['especialidad']).text AS specialty,
       coalesce(col['unidad'], col['unidad_de_negocio']).text AS unit,
       coalesce(col['ciudad'], col['ubicacion']).text AS town,
       if(hiring = 'OPS', NULL, col['rodamiento'].number) AS travel,
       if(hiring = 'OPS', col['tarifa_ajustada'].number,
          col['salario_con_carga'].number + coalesce(travel / 188, 0)) AS net_rate,
       if(hiring = 'OPS', col['pacientes_por_hora'].number, NULL) AS patients_per_hour
FROM data_rows
WHERE folder = 'tariffs' AND sheet_name IN ('VALOR HORA NOMINA', 'TARIFAS OPS')
