WITH {{record_views}}
SELECT practitioner_id, count(*) AS events, count(DISTINCT patient_id) AS patients,
       (SELECT count(*) FROM fee_versions WHERE professional_id = practitioner_id) AS fee_versions,
       (SELECT max(f.recorded_at) FROM fee_versions AS f WHERE professional_id = practitioner_id)
           AS last_fee_at
FROM admitted_events
WHERE contract_code IN (57, 77, 91, 92, 101) AND practitioner_id IS NOT NULL
GROUP BY practitioner_id
