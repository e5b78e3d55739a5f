WITH {{record_views}}
SELECT DISTINCT detail_id, event_id, encounter_id, admitted_id AS patient_id, contract_code,
       coalesce(drug_code, 0) AS drug_code, requested_at,
       CASE status WHEN 'RE' THEN 'solicitud' WHEN 'DT' THEN 'despacho' WHEN 'CA' THEN 'cancelada'
           WHEN 'AN' THEN 'anulada' WHEN 'DP' THEN 'parcialmente' ELSE '-1' END AS status,
       requested, dispensed,
       CASE WHEN d.note NOT IN ('None', 'nan', 'NAN', 'NaT') THEN d.note[1:20] END AS location
FROM dispensations AS d JOIN admitted_events USING (event_id)
WHERE action IS NOT NULL
