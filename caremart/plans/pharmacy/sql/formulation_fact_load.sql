WITH {{record_views}}
SELECT formulation_id, event_id, admitted_id AS patient_id, contract_code, action, drug_code,
       name AS drug, f.recorded_at,
       concat(TRY_CAST(round(dose) AS INT), ' ', periodicity) AS dosing,
       route, coalesce(treatment_days, 0) AS treatment_days, quantity, is_suspended,
       CASE WHEN annotations NOT IN ('None', 'nan', 'NAN', 'NaT') THEN annotations END
           AS annotations
FROM formulations AS f
JOIN admitted_events USING (event_id)
LEFT JOIN code_lists ON kind = 'drug' AND code = drug_code
WHERE drug_code <> 0 AND action IS NOT NULL
