WITH {{workbook_rows}}
SELECT text AS cell_text, count(*) AS occurrences, cell.number AS as_number, cell.money AS as_money,
       cell.day AS as_date, cell.id AS as_identifier
FROM texts JOIN readings USING (text)
GROUP BY ALL
