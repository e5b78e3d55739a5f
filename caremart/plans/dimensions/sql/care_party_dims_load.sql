WITH {{record_views}},
parties AS (
    SELECT 'patient' AS role, patient_id AS user_id FROM admitted_events
    UNION
    SELECT 'practitioner', practitioner_id FROM admitted_events
),
cleaned AS (
    SELECT user_id, birth_date,
           CASE WHEN COLUMNS('document|name_1|sex|mobile') NOT IN ('None', 'nan', 'NAN', 'NaT')
               THEN COLUMNS('document|name_1|sex|mobile') END
    FROM people
)
SELECT role, user_id, document_type, document_number, given_name_1, family_name_1, sex, birth_date,
       mobile
FROM parties JOIN cleaned USING (user_id)
