-- "file_lines" has each non-empty line's fields by position (pos). "records" has, for the lines as
-- wide as their file's first, the fields by heading name (col) and a priority, lowest prevailing.
file_texts AS (
    SELECT file_id, folder, file_name, landed_at,
           CASE folder WHEN 'towns' THEN ';' ELSE ',' END AS separator,
           CASE folder WHEN 'towns' THEN array_to_string(
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')
           ELSE decode(content) END AS body
    FROM landed_files
    WHERE folder IN ('claims', 'segments', 'towns')
),
split_lines AS (
    SELECT file_id, folder, file_name, landed_at,
           row_number() OVER (PARTITION BY file_id ORDER BY n) AS line_no,
           regexp_extract_all(line || separator,
               '([ \t]*"(?:[^"]|"")*"[ \t]*|[^' || separator || ']*)' || separator, 1) AS fields
    FROM file_texts, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS l(line, n)
    WHERE line <> ''
),
texts AS (
    SELECT file_id, line_no, n - 1 AS field_no,
           trim(CASE WHEN regexp_full_match(field, '[ \t]*"(?:[^"]|"")*"[ \t]*')
                THEN replace(trim(field, E' \t')[2:-2], '""', '"') ELSE field END,
                E' \t\r\n') AS text
    FROM split_lines, unnest(fields) WITH ORDINALITY AS f(field, n)
    WHERE text NOT IN ('', 'None', 'nan', 'NAN', 'NaT')
),
{{cell_readings}},
file_lines AS (
    SELECT *, len(fields) AS width
    FROM split_lines LEFT JOIN (
        SELECT file_id, line_no, map_from_entries(list((field_no, cell))) AS pos
        FROM texts JOIN readings USING (text) GROUP BY ALL
    ) USING (file_id, line_no)
),
named_fields AS (
    SELECT file_id, list({'name': name, 'field_no': field_no}) AS named
    FROM (
        SELECT file_id, cell.name AS name, min(field_no) AS field_no
        FROM texts JOIN readings USING (text) WHERE line_no = 1 GROUP BY ALL
    )
    GROUP BY ALL
),
records AS (
    SELECT file_id, folder, file_name, (-epoch_us(landed_at), -file_id, line_no) AS priority,
           map_from_entries([(n.name, pos[n.field_no]) FOR n IN named]) AS col
    FROM file_lines LEFT JOIN named_fields USING (file_id)
    QUALIFY line_no > 1 AND width = first(width) OVER (PARTITION BY file_id ORDER BY line_no)
)
