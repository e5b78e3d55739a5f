-- Amounts are compared in hundredths, which keeps percentages exact.
WITH {{workbook_rows}},
entries AS (
    SELECT upload_id, row_no, cell_no::INT AS cell_no, pos[2].text AS indicator,
           headings[cell_no].day AS period, pos[cell_no].text AS reported,
           regexp_extract(pos[5].text, '(?s)^(>=|<=|>|<|==) (.*)$', ['sign', 'rest']) AS parts,
           TRY_CAST(regexp_extract(regexp_replace(parts['rest'], '[$,M%]', '', 'g'),
                                   '^-?\d{1,15}(\.\d+)?$') AS DECIMAL(34, 18))
               * if(contains(parts['rest'], '%'), 1, 100) AS goal_hundredths,
           TRY_CAST(regexp_extract(replace(replace(reported, ',', '.'), '%', ''),
                                   '^-?\d{1,15}(\.\d+)?$') AS DECIMAL(34, 18))
               * if(contains(reported, '%'), 1, 100) AS actual_hundredths,
           coalesce(actual_hundredths, 0) - coalesce(goal_hundredths, 0) AS excess
    FROM data_rows, unnest(map_keys(headings)) AS cells(cell_no)
    WHERE folder = 'indicators' AND sheet_no = 0 AND pos[0].number IS NOT NULL AND cell_no >= 6
)
SELECT upload_id, row_no, cell_no, indicator, period,
       if(goal_hundredths IS NULL, '>=', parts['sign']) AS comparison,
       coalesce(goal_hundredths::VARCHAR || 'e-2', '0')::DOUBLE AS goal,
       CASE WHEN goal_hundredths IS NULL THEN 'Otro' WHEN contains(parts['rest'], '%') THEN '%'
            WHEN contains(parts['rest'], 'M') THEN '$' ELSE 'Otro' END AS unit,
       (actual_hundredths::VARCHAR || 'e-2')::DOUBLE AS actual,
       CASE comparison WHEN '>=' THEN excess >= 0 WHEN '<=' THEN excess <= 0
           WHEN '>' THEN excess > 0 WHEN '<' THEN excess < 0 ELSE excess = 0 END AS met
FROM entries
