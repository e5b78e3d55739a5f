WITH leaves AS (
    SELECT date_trunc('month', landed_at)::DATE AS month, (file_id, document_pos) AS document,
           regexp_replace(path, '(\\.)|(\[)[0-9]+', '\1\2', 'g') AS field,
           nullif(value_type, 'null') AS value_type
    FROM ({{plans.pharmacy.prescription_fields_load}}) JOIN landed_files USING (file_id)
),
months AS (
    SELECT month, count(DISTINCT document) AS landed, row_number() OVER (ORDER BY month) AS month_no
    FROM leaves GROUP BY month
),
usage AS (
    SELECT month_no, field, count(DISTINCT document) AS documents,
           count(DISTINCT document) FILTER (value_type IS NOT NULL) AS filled,
           string_agg(DISTINCT value_type, ',' ORDER BY value_type) AS value_types
    FROM leaves JOIN months USING (month) GROUP BY ALL
),
reported AS (SELECT month_no, field FROM usage UNION SELECT month_no + 1, field FROM usage)
SELECT month, reported.field, coalesce(own.documents, 0) AS documents,
       coalesce(own.filled, 0) AS filled, coalesce(own.documents, 0) / landed AS share,
       own.value_types,
       CASE WHEN own.documents IS NULL THEN 'gone'
           WHEN reported.month_no = min(reported.month_no) OVER (PARTITION BY reported.field)
               THEN 'new'
           WHEN earlier.documents IS NULL THEN 'returned'
           WHEN earlier.value_types <> own.value_types THEN 'retyped' END AS change
FROM reported
JOIN months ON months.month_no = reported.month_no
LEFT JOIN usage AS own ON own.month_no = reported.month_no AND own.field = reported.field
LEFT JOIN usage AS earlier
    ON earlier.month_no = reported.month_no - 1 AND earlier.field = reported.field
