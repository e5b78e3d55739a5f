SELECT patient_id, section, form_code, item_code, value_id, recorded_at, value_text, value_number
FROM chart_values
QUALIFY row_number() OVER (
    PARTITION BY patient_id, section, form_code, item_code
    ORDER BY recorded_at DESC, value_id DESC) = 1
