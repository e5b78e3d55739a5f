WITH {{workbook_rows}},
first_contracts AS (
    SELECT upload_id, col['nit'].id AS tax_id, col['inicio_facturacion'].day AS billing_start,
           upper(col['clasificacion'].text) AS classification
    FROM data_rows WHERE folder = 'new_contracts' AND sheet_no = 0
    QUALIFY row_number() OVER (PARTITION BY upload_id, tax_id ORDER BY row_no) = 1
),
services AS (
    SELECT upload_id, row_no, col['nit'].id AS tax_id,
           regexp_replace(strip_accents(upper(col['programa'].text)), '[^\x00-\x7F]', '', 'g')
               AS programme,
           col['servicios'].text AS service, col['cantidades'].whole AS quantity
    FROM data_rows WHERE folder = 'new_contracts' AND sheet_no = 1
    QUALIFY row_number() OVER (PARTITION BY tax_id, programme, service ORDER BY priority) = 1
)
SELECT services.*, billing_start, classification
FROM services LEFT JOIN first_contracts USING (upload_id, tax_id)
