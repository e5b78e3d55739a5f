-- Spark SQL. Adds how many fee versions each practitioner of a workload has, and the latest.
SELECT workload.practitioner_id,
       workload.events,
       workload.patients,
       coalesce(fees.versions, 0) AS fee_versions,
       fees.last_fee_at
FROM {workload} AS workload
LEFT JOIN (
    SELECT professional_id, count(*) AS versions, max(recorded_at) AS last_fee_at
    FROM {fee_versions}
    GROUP BY professional_id
) AS fees ON fees.professional_id = workload.practitioner_id
