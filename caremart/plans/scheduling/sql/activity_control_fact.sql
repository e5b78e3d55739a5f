WITH named AS (
    SELECT a.appointment_id, a.patient_id, a.appointment_at,
           if(a.status = 'Asistida' AND e.event_id IS NULL, 'No asistida', a.status) AS status,
           replace(lower(f.name), 'historia clínica de ', '') AS form,
           if(form IS NULL OR regexp_matches(form,
                  'regis|histor|nota|rehabilita|cargue|terapia|asignac|segui|certificado|orden m'),
              lower(x.name), form) AS chosen,
           regexp_replace(strip_accents(replace(chosen, 'ñ', 'ni')), '[^\x00-\x7F]', '', 'g')
               AS plain,
           regexp_replace(plain,
               'telemedicina|\.+|adulto|presencial|\(domiciliaria\)|especializada'
               || '|^programa de|programa|primera vez|control', '', 'g') AS bare,
           replace(regexp_replace(trim(regexp_replace(bare, '[ \t\r\n]+', ' ', 'g')),
               'cronicos|hoja ingreso domiciliario', 'medicina general', 'g'),
               'anticoagulacion', 'toxicologia') AS text
    FROM appointments AS a
    JOIN code_lists AS x ON x.kind = 'exam' AND x.code = a.exam_code
    LEFT JOIN care_events AS e ON e.event_id = a.event_id
    LEFT JOIN code_lists AS f ON f.kind = 'action' AND f.code = e.action_code
)
SELECT appointment_id, patient_id, appointment_at, status, CASE
    WHEN text LIKE 'neurologia pediatrica%' THEN 'neurologia pediatrica'
    WHEN text LIKE 'neurologia%' AND text NOT LIKE '%pediatrica%' THEN 'neurologia'
    WHEN text LIKE 'asesoria far%' THEN 'quimico farmaceutico'
    WHEN text LIKE 'aplicacion%' THEN 'aplicacion medicamentos'
    WHEN text LIKE '%reumatologia%' AND text NOT LIKE 'procedimiento%' THEN 'reumatologia'
    ELSE text
END AS activity
FROM named
