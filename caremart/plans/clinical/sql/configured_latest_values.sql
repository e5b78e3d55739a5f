SELECT patient_id, code AS field_code, name AS field, recorded_at, value_text, value_number,
       count(*) OVER (PARTITION BY patient_id, code) AS versions
FROM chart_values JOIN code_lists USING (form_code, item_code)
WHERE kind = 'report_field' AND category = section
QUALIFY row_number() OVER (
    PARTITION BY patient_id, code ORDER BY recorded_at DESC, value_id DESC) = 1
