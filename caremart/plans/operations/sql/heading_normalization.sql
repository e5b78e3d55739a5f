WITH {{workbook_rows}},
headings AS (
    SELECT *, cell.name AS snake_name, string_split(cell.name, '_') AS parts
    FROM texts JOIN readings USING (text)
    WHERE row_no = 0 AND cell.name <> ''
)
SELECT folder, snake_name,
       concat(parts[1], array_to_string([upper(p[1]) || p[2:] FOR p IN parts[2:]], ''))
           AS camel_name,
       count(DISTINCT (upload_id, sheet_no)) AS sheets, count(DISTINCT text) AS spellings,
       min(cell_no)::INT AS first_position, max(cell_no)::INT AS last_position
FROM headings
GROUP BY ALL
