WITH {{prescription_documents}},
flattened AS (
    SELECT file_id, document_pos::INT AS document_pos, (m - 1)::INT AS medicine_pos,
           (i - 1)::INT AS ingredient_pos, prescription_no, drug ->> 'DescMedPrinAct' AS medicine,
           part ->> 'CodPriAct' AS ingredient,
           [TRY_CAST(regexp_extract(replace(trim(text, E' \t\r\n'), ',', '.'), '^-?\d+(\.\d+)?$')
                     AS DOUBLE)
            FOR text IN [drug ->> 'Dosis', part ->> 'ConcCant', part ->> 'CantCont']] AS amounts
    FROM documents,
         unnest(json_extract(document, '$.medicamentos[*]')) WITH ORDINALITY AS drugs(drug, m),
         unnest(json_extract(drug, '$.PrincipiosActivos[*]')) WITH ORDINALITY AS parts(part, i)
    WHERE json_type(part) = 'OBJECT'
)
SELECT * EXCLUDE (amounts), amounts[1] AS dose, amounts[2] AS concentration,
       amounts[3] AS content_amount
FROM flattened
