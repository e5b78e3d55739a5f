WITH {{workbook_rows}},
bookings AS (
    SELECT upload_id, row_no, split_part(file_name, '_', 1) AS site
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0
),
entries AS (
    SELECT * FROM code_lists
    WHERE kind = 'office' AND code IN (2, 3, 12) OR kind = 'contract' AND code IN (52, 53, 54)
)
SELECT upload_id, row_no, site, min(code) FILTER (kind = 'office') AS office_code,
       arg_min(name, code) FILTER (kind = 'office') AS office,
       min(code) FILTER (kind = 'contract') AS contract_code,
       arg_min(name, code) FILTER (kind = 'contract') AS contract
FROM bookings LEFT JOIN entries ON site <> '' AND contains(upper(name), upper(site))
GROUP BY ALL
