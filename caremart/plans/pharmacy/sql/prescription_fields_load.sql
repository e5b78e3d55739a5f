WITH RECURSIVE files AS (
    SELECT file_id, TRY_CAST(try(decode(content)) AS JSON) AS body
    FROM landed_files WHERE folder = 'prescriptions'
),
nodes AS (
    SELECT file_id, (n - 1)::INT AS document_pos, '$' AS path, NULL::VARCHAR AS parent_path,
           CASE WHEN json_type(node, '$.prescripcion.NoPrescripcion') = 'VARCHAR'
               THEN node ->> '$.prescripcion.NoPrescripcion' END AS prescription_no,
           node
    FROM files, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS documents(node, n)
    WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT file_id, document_pos,
           nodes.path || CASE json_type(node) WHEN 'ARRAY' THEN '[' || child.key || ']'
               ELSE '.' || regexp_replace(child.key, '([.\[\\])', '\\\1', 'g') END,
           nodes.path, prescription_no, child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT * EXCLUDE (node),
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
           WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(coalesce(json_type(node), 'NULL')) END AS value_type,
       CASE WHEN value_type IN ('string', 'boolean') THEN node ->> '$' END AS value_text,
       CASE WHEN value_type = 'number' THEN node::DOUBLE END AS value_number
FROM nodes
WHERE value_type NOT IN ('array', 'object') OR node::VARCHAR IN ('[]', '{}')
