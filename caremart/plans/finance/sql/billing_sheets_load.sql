WITH {{workbook_rows}},
{{month_names}},
lines AS (
    SELECT *, last_value(upper(pos[1].text) IGNORE NULLS)
        OVER (PARTITION BY upload_id ORDER BY row_no) AS client
    FROM data_rows WHERE folder = 'billing' AND sheet_no = 0 AND row_no >= 6
),
entries AS (
    SELECT *,
           regexp_replace(replace(headings[cell_no].name, '_', ''), '^facturacion', '') AS heading
    FROM lines, unnest(map_keys(headings)) AS cells(cell_no)
    WHERE cell_no >= 5 AND client IS DISTINCT FROM 'TOTALES'
)
SELECT upload_id, row_no, cell_no::INT AS cell_no,
       (SELECT min(pos[0].id) FROM lines AS l
        WHERE l.upload_id = e.upload_id AND l.client = e.client) AS tax_id,
       client, make_date(heading[-4:]::INT, month_no, 1) AS month, pos[2].text AS service,
       CASE upper(pos[3].text) WHEN 'NUEVO PROGRAMA' THEN 'NUEVOS PROGRAMAS'
           WHEN 'NUEVA REGION' THEN 'NUEVAS REGIONES'
           WHEN 'NUEVO CONTRATO' THEN 'NUEVOS CONTRATOS' END AS classification,
       pos[4].text AS contract_type, pos[cell_no].number AS amount
FROM entries AS e JOIN month_names ON month_name = regexp_extract(heading, '^(.*)\d{4}$', 1)
QUALIFY row_number() OVER (
    PARTITION BY client, month, service, contract_type ORDER BY priority, cell_no) = 1
