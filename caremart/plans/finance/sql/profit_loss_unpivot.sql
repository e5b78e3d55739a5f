WITH {{workbook_rows}},
{{month_names}},
entries AS (
    SELECT *, headings[cell_no].text AS heading
    FROM data_rows, unnest(range(1, 25)) AS cells(cell_no)
    WHERE folder = 'profit_loss' AND sheet_name <> 'Ppto' AND pos[0].text NOT IN (
        'Ingresos Netos', 'Costos Totales', 'Utilidad bruta', '% Margen', 'Gastos Totales',
        'Utilidad Operativa', 'EBITDA Ajustado')
)
SELECT upload_id, sheet_no, row_no, cell_no::INT AS cell_no,
       split_part(file_name, '_', 1) AS business_unit, sheet_name AS cost_centre,
       pos[0].text AS concept, make_date(2000 + TRY_CAST(heading[5:] AS INT), month_no, 1) AS month,
       if(pos[cell_no].text IS NULL, 0, pos[cell_no].number) AS amount
FROM entries LEFT JOIN month_names
    ON regexp_extract(heading, '^(...)-\d\d$', 1) = upper(month_name[1]) || month_name[2:3]
