WITH {{workbook_rows}},
uploads AS (
    SELECT upload_id, folder, max(landed_at)::DATE AS checked_on,
           if(folder = 'survey', 'hora_de_inicio', 'fecha_recepcion') AS dated_by,
           if(folder = 'complaints', bool_or(sheet_no = 1), upload_id NOT IN (
               SELECT upload_id FROM named_columns WHERE sheet_no = 0 AND name = 'hora_de_inicio'
           ))::INT AS sheet_no
    FROM sheet_rows WHERE folder IN ('complaints', 'survey')
    GROUP BY upload_id, folder
)
SELECT upload_id, folder, checked_on, max(col[dated_by].day) AS data_date,
       if(data_date IS NULL OR data_date < checked_on - 1, 'retrasada', 'al_dia') AS freshness
FROM uploads LEFT JOIN data_rows USING (upload_id, folder, sheet_no)
GROUP BY upload_id, folder, checked_on
