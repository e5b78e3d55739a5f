WITH {{workbook_rows}}
SELECT upload_id, row_no, col['fecha_reporte'].day AS reported_on,
       upper(col['tipo_documento'].text) AS document_type,
       upper(col['documento'].id) AS document_number, upper(col['cie_10'].text) AS diagnosis,
       nullif(col['das_28'].number, 300) AS das_28, nullif(col['haq'].number, 300) AS haq,
       nullif(col['consultas_anio'].number, 300) AS visits, upper(col['biologico'].text) AS biologic
FROM data_rows
WHERE folder = 'arthritis' AND sheet_no = 0
QUALIFY row_number() OVER (
    PARTITION BY reported_on, document_type, document_number ORDER BY priority) = 1
