WITH {{prescription_documents}},
lines AS (
    SELECT DISTINCT prescription_no, kind, coalesce(line ->> 'ConOrden', '0') AS order_no,
           [line ->> field FOR field IN key_fields] AS line_key
    FROM documents, (VALUES
        ('medicines', ['DescMedPrinAct']), ('ingredients', ['CodPriAct']),
        ('procedures', ['CodCUPS']), ('nutritionals', ['CodForma', 'CodFreAdmon']),
        ('services', ['CodSerComp'])
    ) AS kinds(kind, key_fields), unnest(CASE kind
        WHEN 'medicines' THEN json_extract(document, '$.medicamentos[*]')
        WHEN 'ingredients' THEN json_extract(document, '$.medicamentos[*].PrincipiosActivos[*]')
        WHEN 'procedures' THEN json_extract(document, '$.procedimientos[*]')
        WHEN 'nutritionals' THEN json_extract(document, '$.productosnutricionales[*]')
        ELSE json_extract(document, '$.serviciosComplementarios[*]')
    END) AS elements(line)
    WHERE json_type(line) = 'OBJECT'
),
counts AS (
    SELECT prescription_no, histogram(kind) AS kinds FROM lines GROUP BY ALL
)
SELECT prescription_no, file_id, prescribed_on, header ->> 'NroIDPaciente' AS patient_document,
       header ->> 'CodDxPpal' AS diagnosis, coalesce((header ->> 'EstPres')::INT, 0) AS status,
       coalesce(kinds['medicines'], 0)::BIGINT AS medicines,
       coalesce(kinds['ingredients'], 0)::BIGINT AS ingredients,
       coalesce(kinds['procedures'], 0)::BIGINT AS procedures,
       coalesce(kinds['nutritionals'], 0)::BIGINT AS nutritionals,
       coalesce(kinds['services'], 0)::BIGINT AS services
FROM documents LEFT JOIN counts USING (prescription_no)
QUALIFY row_number() OVER (PARTITION BY prescription_no ORDER BY priority) = 1
