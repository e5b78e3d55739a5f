WITH {{workbook_rows}}
SELECT upload_id, row_no, col['principio_activo'].text AS ingredient,
       col['registro_sanitario'].text AS registration,
       TRY_CAST(regexp_extract(regexp_replace(col['factor_de_conversion'].text, '\D', '', 'g'),
                               '^\d{1,9}$') AS INT) AS pack_units,
       col['valor_unitario'].money AS unit_price, col['valor_presentacion'].money AS pack_price,
       col['precio_maximo'].money AS max_price
FROM data_rows
WHERE folder = 'drug_prices' AND sheet_no = 0
