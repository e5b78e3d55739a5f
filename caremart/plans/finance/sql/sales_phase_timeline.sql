WITH {{workbook_rows}},
phases AS (
    SELECT *, pos[3].day AS started_on, pos[3 + phase].exact AS days
    FROM data_rows, unnest([7, 14, 28, 42, 56, 70, 80]) WITH ORDINALITY AS plan(planned, phase)
    WHERE folder = 'deals' AND sheet_no = 0 AND pos[1].text IS NOT NULL AND started_on IS NOT NULL
)
SELECT upload_id, row_no, phase::INT AS phase, pos[0].text AS label,
       split_part(pos[1].text, '-', 1) AS tax_id, upper(pos[2].text) AS company, started_on,
       started_on + planned AS estimated_end,
       started_on + floor(sum(if(days BETWEEN 0 AND 9999, days, 0))
           OVER (PARTITION BY upload_id, row_no ORDER BY phase))::INT AS real_end
FROM phases
