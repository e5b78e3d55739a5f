WITH {{record_views}},
prescribed AS (
    SELECT f.recorded_at::DATE AS day, coalesce(contract_code, 0) AS contract_code, drug_code,
           count(*) AS prescriptions,
           sum(quantity) FILTER (is_suspended IS NOT TRUE) AS units_prescribed
    FROM formulations AS f JOIN admitted_events USING (event_id)
    WHERE drug_code <> 0 AND action IS NOT NULL
    GROUP BY ALL
),
handled AS (
    SELECT requested_at::DATE AS day, coalesce(contract_code, 0) AS contract_code,
           coalesce(drug_code, 0) AS drug_code, count(*) AS request_lines,
           count(*) FILTER (status = 'DT') AS lines_complete,
           count(*) FILTER (status = 'DP') AS lines_partial,
           count(*) FILTER (status = 'RE') AS lines_waiting,
           count(*) FILTER (status IN ('CA', 'AN')) AS lines_withdrawn,
           sum(requested) FILTER (status IN ('CA', 'AN') IS NOT TRUE) AS units_requested,
           sum(dispensed) FILTER (status IN ('CA', 'AN') IS NOT TRUE) AS units_dispensed
    FROM (SELECT DISTINCT * FROM dispensations) JOIN admitted_events USING (event_id)
    WHERE action IS NOT NULL
    GROUP BY ALL
)
SELECT *, units_dispensed / nullif(units_requested, 0) AS fill_rate
FROM (
    SELECT day, contract_code, drug_code, coalesce(COLUMNS('prescri|lines|units'), 0)::BIGINT
    FROM prescribed FULL JOIN handled USING (day, contract_code, drug_code)
)
