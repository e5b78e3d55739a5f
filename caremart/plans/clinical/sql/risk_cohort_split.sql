WITH {{workbook_rows}},
typed AS (
    SELECT *, upper(col['tipo_documento'].text) AS document_type,
           upper(col['documento'].id) AS document_number, upper(col['sexo'].text) AS letter
    FROM data_rows WHERE folder = 'risk_cohort' AND sheet_no = 0 AND document_number IS NOT NULL
)
SELECT upload_id, row_no, document_type, document_number,
       first_value(upper(col['nombre'].text)) OVER patient AS patient_name,
       first_value(CASE letter WHEN 'M' THEN 'MASCULINO' WHEN 'F' THEN 'FEMENINO' ELSE letter END)
           OVER patient AS sex,
       first_value(col['fecha_nacimiento'].day) OVER patient AS birth_date,
       col['periodo'].day AS period, upper(col['enfermera'].text) AS nurse,
       upper(col['equipo'].text) AS team, upper(col['hta'].text) AS hypertension,
       upper(col['dm'].text) AS diabetes, col['imc'].number AS bmi,
       col['creatinina'].number AS creatinine, col['hba1c'].number AS hba1c,
       col['fecha_hba1c'].day AS hba1c_on
FROM typed
WINDOW patient AS (PARTITION BY document_type, document_number ORDER BY priority)
QUALIFY row_number() OVER (
    PARTITION BY document_type, document_number, nurse, team, period ORDER BY priority) = 1
