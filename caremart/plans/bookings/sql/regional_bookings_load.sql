WITH {{workbook_rows}}
SELECT upload_id, row_no, upper(col['sede_de_u_o'].text) AS site,
       upper(col['tip_doc_identifica'].text) AS document_type,
       upper(col['num_identificacion'].id) AS document_number,
       col['primer_nombre'].text || ' ' || col['segundo_nombre'].text || ' '
           || col['ic_apellido'].text || ' ' || col['ic_apellido_soltero'].text AS patient_name,
       CASE col['sexo'].text WHEN 'H' THEN 'MASCULINO' WHEN 'M' THEN 'FEMENINO'
           ELSE col['sexo'].text END AS sex,
       col['fecha_nacimiento'].day AS birth_date, col['fecha_de_entrada'].day AS assigned_on,
       col['fecha_citacion'].day AS visit_date,
       coalesce(nullif(regexp_extract(upper(col['prestacion'].text), '[0-9]+[0-9A-Z_]$'), ''),
                'NO DATA') AS procedure_code,
       upper(col['creado_por'].text) AS created_by,
       regexp_replace(col['episodio'].text, '^((?:NO )?)ASISTIDOS$', '\1ASISTIDAS') AS status,
       (visit_date - assigned_on)::INT AS wait_days,
       (col['fecha_deseada'].day - assigned_on)::INT AS desired_wait_days
FROM data_rows
WHERE folder = 'regional' AND sheet_no = 0
QUALIFY row_number() OVER (
    PARTITION BY site, document_type, document_number, assigned_on, visit_date, procedure_code,
                 created_by
    ORDER BY priority) = 1
