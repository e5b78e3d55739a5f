WITH {{workbook_rows}},
sheets AS (SELECT * FROM data_rows WHERE folder = 'activities'),
counts AS (
    SELECT *, 3 AS cell_no, pos[1].day AS period, pos[2].text AS detail, pos[0].text AS site
    FROM sheets WHERE sheet_name = 'Enfermeria'
    UNION ALL
    SELECT *, 2, pos[0].day, pos[1].text, 'GENERAL'
    FROM sheets WHERE sheet_name IN ('Terapias', 'Llamadas')
    UNION ALL
    SELECT *, pos[0].day, headings[n].text, 'GENERAL'
    FROM sheets, unnest(map_keys(headings)) AS cells(n)
    WHERE sheet_name IN ('Resolutividad', 'Triage') AND n >= 1
    UNION ALL
    SELECT *, pos[0].day, pos[1].text || '-' || headings[n].text, 'GENERAL'
    FROM sheets, unnest(map_keys(headings)) AS cells(n)
    WHERE sheet_name = 'Satisfaccion' AND n >= 2
)
SELECT upload_id, sheet_no, row_no, cell_no::INT AS cell_no, period, sheet_name AS concept, detail,
       site, coalesce(pos[cell_no].whole, 0) AS quantity
FROM counts
