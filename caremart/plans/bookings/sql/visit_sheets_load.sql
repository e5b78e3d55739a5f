WITH {{workbook_rows}},
visits AS (
    SELECT *, trim(replace(replace(replace(replace(upper(pos[1].text),
        'CONSULTA PREFERENTE', ''), 'CONSULTA PRIORITARIA', ''),
        'FONOAUDIOLOGIA', 'TERAPIA DE LENGUAJE'), 'FISIOTERAPIA', 'TERAPIA FÍSICA'), E' \t\r\n')
        AS wording
    FROM data_rows WHERE folder = 'visits' AND sheet_no = 0
)
SELECT upload_id, row_no, pos[0].text AS site,
       if(wording LIKE '%TERAPIA FÍSICA%' AND pos[5].text LIKE '%Primera vez%',
          'TERAPIA FÍSICA 1RA VEZ', wording) AS service,
       coalesce(pos[2].day, pos[3].day) AS requested_on, pos[3].day AS visit_date,
       pos[4].text AS professional,
       coalesce(regexp_replace(pos[6].text, '[^\x00-\x7F]', '', 'g')[1:2], 'CC') AS document_type,
       pos[7].id AS document_number,
       CASE coalesce(pos[8].text, 'Asistió') WHEN 'Asistió' THEN 'ASISTIDO'
           WHEN 'No asistió' THEN 'NO ASISTIDO' WHEN 'Cancelada' THEN 'CANCELADO'
           WHEN 'Reprogramada' THEN 'REPROGRAMADA' ELSE pos[8].text END AS status,
       pos[9].text AS procedures
FROM visits
WHERE professional IS NOT NULL AND document_number IS NOT NULL
