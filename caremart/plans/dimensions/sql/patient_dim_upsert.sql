WITH {{workbook_rows}},
offered AS (
    SELECT 1 AS turn, folder, priority, col['tipo_documento'].text AS kind,
           col['documento'].id AS number, col['nombre'].text AS name,
           col['fecha_nacimiento'].day AS birth_date
    FROM data_rows WHERE folder = 'risk_cohort' AND sheet_no = 0
    UNION ALL
    SELECT 2, folder, priority, col['tip_doc_identifica'].text, col['num_identificacion'].id,
           concat_ws(' ', col['primer_nombre'].text, col['segundo_nombre'].text,
                     col['ic_apellido'].text, col['ic_apellido_soltero'].text),
           col['fecha_nacimiento'].day
    FROM data_rows WHERE folder = 'regional' AND sheet_no = 0
    UNION ALL
    SELECT 3, folder, priority, col['tipoidentificacion'].text, col['numeroidentificacion'].id,
           col['title'].text, NULL
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0
)
SELECT upper(kind) AS document_type, upper(number) AS document_number,
       nullif(upper(name), '') AS patient_name, birth_date,
       arg_min(folder, turn) OVER (PARTITION BY upper(kind), upper(number)) AS first_feed,
       folder AS last_feed
FROM offered
WHERE kind IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(kind), upper(number) ORDER BY turn DESC, priority) = 1
