WITH admissions AS (
    SELECT encounter_id, patient_id FROM ({{plans.homecare.home_care_wide_report}})
),
fields AS (
    SELECT code, category, form_code,
           CASE WHEN (category = 'scale' AND form_code IN (12, 58))
                  OR (category = 'custom' AND form_code = 290 AND item_code IN (12, 13, 14, 15, 17))
                  OR (category = 'custom' AND form_code = 293 AND item_code IN (3, 4))
                  OR (category = 'custom' AND form_code = 374 AND item_code IN (1, 2, 5, 9))
                THEN 'Seleccione' ELSE '' END AS fallback
    FROM code_lists WHERE kind = 'report_field'
),
texts AS (
    SELECT *, trim(value_text, E' \t\r\n') AS text
    FROM ({{plans.clinical.configured_latest_values}})
),
{{cell_readings}},
cells AS (
    SELECT p.patient_id, string_agg(coalesce(CASE
        WHEN category = 'vital' THEN TRY_CAST(trunc(value_number) AS INTEGER)::VARCHAR
        WHEN category = 'custom' AND form_code IN (25, 375) THEN strftime(cell.day, '%d/%m/%Y')
        ELSE value_text
    END, fallback), '|' ORDER BY code) AS cells
    FROM (SELECT DISTINCT patient_id FROM admissions) AS p
    JOIN fields ON true
    LEFT JOIN texts ON texts.patient_id = p.patient_id AND field_code = code
    LEFT JOIN readings USING (text)
    GROUP BY ALL
),
diagnosed AS (
    SELECT patient_id,
           min(legal_code) FILTER (listed.is_principal) AS diagnosis_1,
           min(legal_code) FILTER (NOT listed.is_principal) AS diagnosis_2,
           max(legal_code) FILTER (NOT listed.is_principal) AS diagnosis_3
    FROM (
        SELECT patient_id, unnest(diagnoses) AS listed
        FROM care_events WHERE action_code IN (1004, 1013, 1023)
    )
    JOIN code_lists ON kind = 'diagnosis' AND code = listed.diagnosis_code
    GROUP BY ALL
)
SELECT encounter_id, row_number() OVER (ORDER BY encounter_id) AS line_no,
       coalesce(document_number, '') AS document_number,
       concat_ws(' ', given_name_1, given_name_2, family_name_1, family_name_2) AS patient_name,
       coalesce(legal_code, '') AS provider_code,
       coalesce(diagnosis_1, '') AS diagnosis_1,
       coalesce(diagnosis_2, '') AS diagnosis_2,
       coalesce(diagnosis_3, '') AS diagnosis_3,
       coalesce(cells.cells, '') AS cells
FROM admissions
JOIN (SELECT encounter_id, office_code FROM encounters) USING (encounter_id)
JOIN people ON user_id = patient_id
LEFT JOIN code_lists ON kind = 'office' AND code = office_code
LEFT JOIN diagnosed USING (patient_id)
LEFT JOIN cells USING (patient_id)
