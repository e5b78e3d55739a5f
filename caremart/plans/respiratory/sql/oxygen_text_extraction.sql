SELECT formulation_id, event_id, coalesce(
    nullif(regexp_extract(text, '(?:^| )(?:o2|ox).+?[^0-9]([0-9]+ ?ho?r?a?s?)', 1), ''),
    nullif(regexp_extract(text, '[0-9] ?l.+[^0-9]([0-9]+ ?ho?r?a?s?)', 1), ''),
    nullif(regexp_extract(text, '([0-9]+ ?ho?(?:ra?)?s?)', 1), ''),
    CASE WHEN regexp_matches(text, 'sueño|noche|nocturno') THEN '12 horas' END
) AS hours, CASE
    WHEN regexp_matches(text, 'concen?t|cn?o?ne?ce?n') THEN 'Concentrador'
    WHEN text LIKE '%bala%' THEN 'Bala de oxigeno'
    WHEN text LIKE '%termo%' THEN 'Termo productor de oxigeno'
END AS device, CASE
    WHEN regexp_matches(text, 'cp[a-z]?p') THEN 'CPAP'
    WHEN regexp_matches(text, 'bp[a-z]?p') THEN 'BPAP'
END AS pressure_support
FROM (SELECT *, replace(lower(annotations), '"', '') AS text FROM formulations)
WHERE regexp_matches(text, 'o2|(^| )ox|[0-9].l.*[i-t].*[^0-9].*[0-9].h[o-s]')
