WITH {{delimited_lines}}
SELECT col['cod_mpio'].text AS town_code, file_id, lower(col['nom_mpio'].text) AS town,
       col['cod_dpto'].text AS department_code, lower(col['nom_dpto'].text) AS department,
       CASE WHEN regexp_full_match(col['area'].text, '-?\d{1,15}([.,]\d+)?')
           THEN replace(col['area'].text, ',', '.')::DOUBLE END AS area
FROM records
WHERE folder = 'towns' AND town_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY town_code ORDER BY priority) = 1
