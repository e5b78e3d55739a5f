WITH {{workbook_rows}}
SELECT upload_id, row_no, upper(col['codigo'].text) AS insurer_code,
       upper(col['nombre'].text) AS insurer, upper(col['extra_i_tiporegimen'].text) AS regime,
       if(upper(col['habilitado'].text) LIKE '%SI%', 1, 0) AS enabled,
       col['extra_iii_nroid'].id AS tax_id, col['fecha_actualizacion'].day AS updated_on
FROM data_rows
WHERE folder = 'insurers' AND sheet_no = 0
QUALIFY row_number() OVER (PARTITION BY insurer_code ORDER BY priority) = 1
