-- The contractor rows among "data_rows", each with its rate.
contractor_rates AS (
    SELECT *, (if(stated < 500, 1000, 1) * stated)::DECIMAL(18, 2) AS rate
    FROM (
        SELECT *, [
            replace(regexp_replace(text, '[$ .]', '', 'g'), ',', '.')::DECIMAL(18, 2)
            FOR text IN [trim(split_part(cell.text, ' /', 1), E' \t\r\n') FOR cell IN [
                pos[list_min([h.key FOR h IN map_entries(headings)
                              IF starts_with(h.value.name, 'tarifa_ajustada')])],
                col['valor_contrato']
            ]]
            IF regexp_full_match(text, '\$? *[0-9][0-9.]{0,14}(,[0-9]{1,2})?')
        ][1] AS stated
        FROM data_rows WHERE folder = 'contractors'
    )
)
