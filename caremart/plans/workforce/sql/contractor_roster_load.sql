WITH {{workbook_rows}},
{{contractor_rates}},
contractors AS (
    SELECT *, lower(coalesce(col['sede'].text, '')) AS place,
           upper(coalesce(col['unidad_de_negocio'].text, '')) AS business
    FROM contractor_rates
)
SELECT upload_id, sheet_no, row_no,
       if(sheet_name LIKE '%FILIAL%', 'AFFILIATE', 'MAIN') AS organisation,
       split_part(col['id'].text, '.', 1)[1:20] AS document_number,
       coalesce(col['apellidos_y_nombre'], col['nombre_completo']).text AS contractor,
       col['inicio_contrato'].day AS started_on,
       if(organisation = 'AFFILIATE' AND started_on < '2022-10-01', DATE '2022-10-01', started_on)
           AS joined_on,
       CASE WHEN place LIKE '%remoto%' OR place LIKE '%remota%' THEN 'Trabajo en casa'
            WHEN regexp_matches(place, '[,;]| y ') THEN 'Varios'
            ELSE upper(place[1]) || place[2:] END AS site,
       CASE WHEN regexp_matches(business, 'ADMINISTRATIVA|GERENCIA') THEN 'UNIDAD ADMINISTRATIVA'
            ELSE coalesce(['UNIDAD ' || word
                           FOR word IN ['DOMICILIARIA', 'PRIMARIA', 'ESPECIALIZADA']
                           IF contains(business, word)][1], business) END AS unit,
       rate
FROM contractors
WHERE col['id'].text IS NOT NULL AND contractor IS NOT NULL
