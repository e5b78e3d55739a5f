-- "data_rows" has each data row's cells by heading name (col) and by position (pos), its sheet's
-- headings by position, and a priority that is lowest for the prevailing row. A column that the
-- sheet lacks is null, whereas a blank cell is a reading whose fields are all null.
texts AS (
    SELECT * FROM (
        SELECT upload_id, folder, sheet_no, row_no, generate_subscripts(cells, 1) - 1 AS cell_no,
               trim(unnest(cells), E' \t\r\n') AS text
        FROM sheet_rows
    )
    WHERE text NOT IN ('', 'None', 'nan', 'NAN', 'NaT')
),
{{cell_readings}},
filled_rows AS (
    SELECT upload_id, sheet_no, row_no, map_from_entries(list((cell_no, cell))) AS pos
    FROM texts JOIN readings USING (text)
    GROUP BY ALL
),
all_rows AS (
    SELECT *, CASE folder
        WHEN 'profit_loss' THEN 9 WHEN 'indicators' THEN 7 WHEN 'billing' THEN 4 WHEN 'deals' THEN 2
        WHEN 'budget' THEN 1 WHEN 'drug_prices' THEN 1 WHEN 'payroll' THEN (sheet_no = 3)::INT
        ELSE 0
    END AS heading_row
    FROM sheet_rows LEFT JOIN filled_rows USING (upload_id, sheet_no, row_no)
),
named_columns AS (
    SELECT upload_id, sheet_no, entry.value.name AS name, min(entry.key) AS cell_no
    FROM all_rows, unnest(map_entries(pos)) AS headings(entry)
    WHERE row_no = heading_row
    GROUP BY ALL
),
layouts AS (
    SELECT upload_id, sheet_no, pos AS headings, len(cells) AS width,
           (SELECT list({'name': name, 'cell_no': cell_no}) FROM named_columns AS n
            WHERE n.upload_id = r.upload_id AND n.sheet_no = r.sheet_no) AS named,
           (SELECT cell FROM readings WHERE text IS NULL) AS blank
    FROM all_rows AS r
    WHERE row_no = heading_row
),
data_rows AS (
    SELECT upload_id, folder, file_name, sheet_no, sheet_name, row_no, pos, headings, width,
           map_from_entries([(n.name, coalesce(pos[n.cell_no], blank)) FOR n IN named]) AS col,
           (-epoch_us(landed_at), -upload_id, sheet_no, row_no) AS priority
    FROM all_rows LEFT JOIN layouts USING (upload_id, sheet_no)
    WHERE row_no > heading_row AND pos IS NOT NULL
)
