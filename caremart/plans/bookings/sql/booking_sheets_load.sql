WITH {{workbook_rows}},
{{month_names}},
bookings AS (
    SELECT *, split_part(file_name, '_', 1) AS site,
           trim(string_split(upper(col['servicio'].text), ':')[1], E' \t\r\n') AS typed_service,
           regexp_extract(lower(col['fecha_deseada'].text),
               '^(\d\d?) (?:de )?([a-z]+) (?:de )?(\d{4})$', ['d', 'm', 'y']) AS spelled,
           replace(upper(col['tipoidentificacion'].text), '.', '') AS typed_kind,
           upper(col['numeroidentificacion'].id) AS typed_number
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0
    QUALIFY row_number() OVER (
        PARTITION BY site, col['id'].id, col['fecha_solicitud_cita'].day ORDER BY priority) = 1
)
SELECT upload_id, row_no, site, col['id'].id AS booking_id,
       col['fecha_solicitud_cita'].day AS requested_on,
       coalesce([name FOR name IN [
           'CONSULTA PRIORITARIA MEDICINA GENERAL', 'CRECIMIENTO Y DESARROLLO', 'TERAPIA FÍSICA',
           'FISIOTERAPEUTAS', 'VEJEZ', 'CITOLOGÍA', 'FISIOTERAPIA'
       ] IF contains(typed_service, name)][1], typed_service, '') AS service,
       coalesce(col['fecha_deseada'].day, try(make_date(spelled.y::INT, month_no, spelled.d::INT)))
           AS desired_on,
       col['fechainiciocita'].day AS visit_date,
       coalesce(regexp_extract(upper(col['tipoconsulta'].text), '^(PRIMERA VEZ|CONTROL)$'), '')
           AS consultation_type,
       if(typed_kind LIKE '%CÉD%', 'CC', coalesce(typed_kind, '')) AS document_type,
       coalesce(if(document_type IN ('CC', 'TI', 'RC', 'NV', 'CE'),
                   nullif(regexp_extract(replace(typed_number, '.', ''), '\d+'), ''), typed_number),
                'NO DATA') AS document_number,
       CASE upper(col['sexo'].text) WHEN 'M' THEN 'MASCULINO' WHEN 'F' THEN 'FEMENINO'
           ELSE coalesce(upper(col['sexo'].text), '') END AS sex,
       coalesce(translate(upper(col['estado_cita'].text), 'ÁÉÍÓÚ', 'AEIOU'), 'NO DATA') AS status,
       nullif(regexp_extract(upper(col['cups'].text), '^[0-9]+[0-9A-Z_]'), '') AS procedure_code
FROM bookings LEFT JOIN month_names ON month_name = spelled.m
