WITH {{workbook_rows}},
complaints AS (
    SELECT col, upper(col['eps_paciente'].text) AS payer, col['unidad'].text AS area,
           trim(regexp_replace(col['edad'].text, '[\pL%]', '', 'g'), E' \t\r\n') AS years
    FROM data_rows
    WHERE folder = 'complaints'
      AND sheet_no = (upload_id IN (SELECT upload_id FROM sheet_rows WHERE sheet_no = 1))::INT
)
SELECT DISTINCT upper(col['canal_de_recepcion'].text) AS channel,
       upper(coalesce(col['cc'], col['tipo_de_documento']).text) AS document_type,
       col['no_documento'].id AS document_number,
       CASE WHEN col['edad'].text NOT ILIKE '%mes%' THEN
           nullif(TRY_CAST(regexp_extract(years, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT), 0)
       END AS age,
       coalesce(regexp_replace(col['telefonos'].text, '[A-Za-z%]', '', 'g')[1:20], '') AS phone,
       if(payer LIKE '%OTROS%' AND area LIKE '%DOMICILIARIA%', 'OTROS DOMICILIARIA', payer)
           AS insurer,
       if(payer LIKE '%OTROS%' AND area LIKE '%DOMICILIARIA%' IS NOT TRUE,
          'OTROS ESPECIALIZADA', area) AS unit,
       col['fecha_recepcion'].day AS received_on, col['fecha_respuesta'].day AS answered_on,
       regexp_replace(upper(col['oportuna'].text), '^SI$', 'OPORTUNA') AS timely,
       upper(col['atribuible'].text) AS attributable,
       upper(coalesce(col['alerta'], col['alerta_de_vencimiento']).text) AS alert,
       regexp_replace(coalesce(col['observaciones'], col['observacion']).text,
                      '[^\x00-\x7F]', '', 'g')[1:255] AS remark
FROM complaints
WHERE channel IS NOT NULL AND timely IN ('OPORTUNA', 'NO OPORTUNA') AND attributable IN ('SI', 'NO')
