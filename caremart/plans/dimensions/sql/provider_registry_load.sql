-- Decodes only the entities that the registry is known to write.
WITH table_rows AS (
    SELECT file_id, landed_at, n, [
        nullif(trim(replace(replace(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'),
            '&#237;', 'í'), '&nbsp;', ' '), chr(160), ' '), '&amp;', '&'), E' \t\r\n'), '')
        FOR cell IN regexp_extract_all(markup, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1)
    ] AS cells
    FROM landed_files, unnest(regexp_extract_all(
        regexp_extract(try(decode(content)), '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>'
    )) WITH ORDINALITY AS r(markup, n)
    WHERE folder = 'providers'
),
headed AS (
    SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY n) AS names FROM table_rows
)
SELECT cells[list_position(names, 'codigo_habilitacion')] AS provider_code, file_id,
       upper(cells[list_position(names, 'nombre_prestador')]) AS provider,
       upper(cells[list_position(names, 'depa_nombre')]) AS department,
       upper(cells[list_position(names, 'muni_nombre')]) AS town,
       cells[list_position(names, 'nits_nit')] AS tax_id,
       cells[list_position(names, 'habilitado')] AS enabled,
       TRY_CAST(regexp_extract(cells[list_position(names, 'fecha_vencimiento')],
                               '^\d{4}-\d\d-\d\d$') AS DATE) AS expires_on
FROM headed
WHERE n > 1 AND provider_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_code ORDER BY landed_at DESC, file_id DESC, n) = 1
