WITH records AS (
    SELECT *, nullif(TRY_CAST(regexp_extract(value_text, '[0-9]+') AS INT), 0) AS hours
    FROM chart_values WHERE section = 'monitoring' AND form_code = 1043 AND item_code = 2822
)
SELECT patient_id, first(hours ORDER BY recorded_at, value_id) AS first_hours,
       last(hours ORDER BY recorded_at, value_id) AS last_hours,
       last_hours - first_hours AS hours_change, CASE
           WHEN hours_change = 0 THEN 'Sin cambios'
           WHEN hours_change <> 0 THEN 'Ajuste en horas'
           WHEN first_hours IS NOT NULL THEN 'Suspensión de Oxígeno'
           WHEN last_hours IS NULL THEN 'En valoración'
       END AS detail
FROM records
GROUP BY patient_id
