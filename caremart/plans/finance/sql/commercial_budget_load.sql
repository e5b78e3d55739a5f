WITH {{workbook_rows}}
SELECT upload_id, row_no, cell_no::INT AS cell_no, upper(pos[0].text) AS classification,
       headings[cell_no].day AS month, pos[cell_no].whole AS amount
FROM data_rows, unnest(range(2, 14)) AS cells(cell_no)
WHERE folder = 'budget' AND sheet_no = 0 AND row_no IN (2, 3, 4)
