WITH {{workbook_rows}}
SELECT upload_id, row_no, col['id'].id AS response_id, col['hora_de_inicio'].day AS answered_on,
       CASE WHEN map_contains(col, 'nombre_completo') THEN col['nombre_completo'].text
            WHEN map_contains(col, 'nombre') AND map_contains(col, 'nombre2')
                THEN col['nombre'].text || ' ' || col['nombre2'].text
            WHEN map_contains(col, 'nombre') THEN col['nombre'].text
            ELSE '' END AS respondent,
       col['numero_de_documento'].id AS document_number, col['sede_de_atencion'].text AS site,
       coalesce(col['calificacion_profesional'], col['calificacion_medica']).text AS rating,
       coalesce(col['recomienda_punto'], col['recomienda_entidad']).text AS recommends
FROM data_rows
WHERE folder = 'survey' AND sheet_no = (upload_id NOT IN (
    SELECT upload_id FROM named_columns WHERE sheet_no = 0 AND name = 'hora_de_inicio'))::INT
