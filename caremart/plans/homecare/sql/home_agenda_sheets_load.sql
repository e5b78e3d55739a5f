WITH {{workbook_rows}}
SELECT upload_id, row_no, col['no_documento'].id AS patient_document,
       col['documento_profesional'].id AS professional_document,
       col['fecha_programado'].day AS planned_on, col['producto'].text AS product,
       col['estado'].text AS status, CASE
           WHEN col['perfil_profesional'].text LIKE '%auxiliar de enfermeria%' THEN 'ENFERMERÍA'
           WHEN col['perfil_profesional'].text LIKE '%terap%' THEN 'RHB'
           ELSE 'MÉDICA'
       END AS area
FROM data_rows
WHERE folder = 'home_agendas' AND sheet_no = 0
