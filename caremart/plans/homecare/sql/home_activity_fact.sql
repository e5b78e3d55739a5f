SELECT DISTINCT event_id, encounter_id, c.patient_id, a.product_code, a.role_code, a.ordered
FROM (SELECT *, unnest(activities) AS a FROM encounters) AS c
JOIN care_events USING (encounter_id)
WHERE a.is_active AND a.role_code IS NOT NULL
  AND a.product_code IN (4984, 4987, 4989, 4990, 4992, 4993, 4994, 40496)
