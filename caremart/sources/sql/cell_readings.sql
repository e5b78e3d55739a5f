-- Reads each row of a preceding table "texts" in every form that a cell can have.
readings AS (
    SELECT text, {
        'text': text,
        'name': regexp_replace(trim(regexp_replace(regexp_replace(
            strip_accents(translate(replace(lower(text), 'ñ', 'ni'), chr(160) || 'ºª', ' oa')),
            '[^\x00-\x7F]', '', 'g'), '[$@&/.:\-\t\r\n]', ' ', 'g'), ' '), ' +', '_', 'g'),
        'number': number::DOUBLE,
        'exact': TRY_CAST(number AS DECIMAL(38, 20)),
        'whole': split_part(number, '.', 1)::BIGINT,
        'money': CASE WHEN regexp_full_match(text, '\$? *[0-9][0-9.]{0,14}(,[0-9]{1,2})?')
            THEN replace(regexp_replace(text, '[$ .]', '', 'g'), ',', '.')::DECIMAL(18, 2) END,
        'day': CASE
            WHEN regexp_full_match(text, '0000-.*|.*/0000') THEN NULL
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(text[1:10], '%Y-%m-%d')::DATE
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(text, '%d/%m/%Y')::DATE
            WHEN regexp_full_match(text, '\d{5}(\.\d+)?') THEN DATE '1899-12-30' + text[1:5]::INT
        END,
        'id': regexp_replace(text, '\.0$', '')
    } AS cell
    FROM (
        SELECT text,
               CASE WHEN regexp_full_match(text, '-?\d{1,15}(\.\d+)?') THEN text END AS number
        FROM (SELECT text FROM texts UNION SELECT NULL)
    )
)
