WITH {{workbook_rows}},
visits AS (
    SELECT * FROM data_rows AS r
    WHERE folder = 'therapy_orders' AND pos[3].text IS NOT NULL AND pos[4].text IS NOT NULL
      AND sheet_no = (
          SELECT min(sheet_no) FROM layouts AS l WHERE l.upload_id = r.upload_id AND l.width >= 18)
    QUALIFY row_number() OVER (
        PARTITION BY pos[0].text, pos[1].text, pos[5].id, pos[6].day, pos[7].text
        ORDER BY priority) = 1
)
SELECT upload_id, row_no, cell_no, pos[1].text AS month_name, pos[5].id AS document_number,
       pos[6].day AS visit_date, pos[7].text AS professional, pos[16].text AS destination,
       string_split(headings[cell_no].text, ' ')[1] AS therapy,
       coalesce(pos[cell_no].whole, 0) AS sessions
FROM visits, unnest([9, 11, 13, 15]) AS cells(cell_no)
