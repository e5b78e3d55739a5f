WITH {{record_views}},
day_diagnoses AS (
    SELECT DISTINCT encounter_id, recorded_at::DATE AS day, diagnosis_code, weight
    FROM admitted_events JOIN known_diagnoses USING (event_id)
),
consultations AS (
    SELECT patient_id, month,
           round(epoch(date_trunc('hour', recorded_at) - birth_date::TIMESTAMP) / 3600 / 8766)::INT
               AS age,
           (SELECT coalesce(sum(weight), 0) FROM day_diagnoses AS d
            WHERE d.encounter_id = e.encounter_id AND d.day = e.recorded_at::DATE) AS weights
    FROM admitted_events AS e JOIN people ON user_id = patient_id
    WHERE contract_code = 8 AND plan_code = 10 AND patient_id <> 14
      AND action_category IS DISTINCT FROM 'administrative'
)
SELECT patient_id, month, max(age) AS age,
       max(weights + len([n FOR n IN [50, 60, 70, 80, 90] IF age >= n]))::BIGINT AS comorbidity
FROM consultations
GROUP BY ALL
