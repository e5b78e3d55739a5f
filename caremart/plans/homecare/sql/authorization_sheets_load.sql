WITH {{workbook_rows}}
SELECT upload_id, row_no, pos[0].day AS issued_on,
       if(shift = 1, nullif(concat_ws(' ', pos[1].text, pos[2].text), ''), pos[1].text) AS patient,
       pos[2 + shift].text AS patient_name, pos[3 + shift].text AS site,
       pos[6 + shift].text AS authorization_no, pos[7 + shift].text AS status,
       pos[9 + shift].text AS procedure_code, pos[11 + shift].whole AS quantity
FROM (SELECT *, if(width = 19, 1, 0) AS shift FROM data_rows)
WHERE folder = 'authorizations' AND sheet_no = 0
