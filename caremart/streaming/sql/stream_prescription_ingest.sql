WITH {{prescription_documents}}
SELECT prescription_no, file_id, header ->> 'NroIDPaciente' AS patient_document,
       coalesce((header ->> 'EstPres')::INT, 0) AS status, count(*) OVER copies AS copies,
       min(landed_at) OVER copies AS first_landed_at
FROM documents
WINDOW copies AS (PARTITION BY prescription_no)
QUALIFY row_number() OVER (PARTITION BY prescription_no ORDER BY priority) = 1
