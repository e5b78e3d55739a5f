WITH {{record_views}}
SELECT formulation_id, f.recorded_at AS prescribed_at, encounter_id,
       patient.document_type || ' ' || patient.document_number AS patient_document,
       patient.full_name AS patient_name, dx.legal_code AS diagnosis, drug.name AS drug,
       drug.category AS form, route,
       concat(TRY_CAST(round(dose) AS INT), ' ', periodicity) AS dosing,
       treatment_days, quantity,
       doctor.document_type || ' ' || doctor.document_number AS prescriber_document,
       doctor.full_name AS prescriber_name
FROM formulations AS f
JOIN admitted_events USING (event_id)
JOIN named_people AS patient ON patient.user_id = admitted_id
JOIN named_people AS doctor ON doctor.user_id = practitioner_id
JOIN code_lists AS drug ON drug.kind = 'drug' AND drug.code = drug_code
LEFT JOIN code_lists AS dx ON dx.kind = 'diagnosis'
    AND dx.code = list_any_value([d.diagnosis_code FOR d IN diagnoses IF d.is_principal])
WHERE contract_code IN (44, 45, 46, 47) AND NOT is_suspended
