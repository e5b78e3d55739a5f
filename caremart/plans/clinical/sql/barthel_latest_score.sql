WITH latest AS (
    SELECT * FROM chart_values
    WHERE section = 'scale' AND form_code = 11 AND item_code BETWEEN 1 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, item_code ORDER BY recorded_at DESC, value_id DESC) = 1
)
SELECT patient_id, count(value_number)::INT AS answered,
       coalesce(sum(trunc(value_number)), 0) AS partial_score,
       CASE WHEN answered = 10 THEN partial_score END AS score, min(recorded_at) AS oldest_answer_at
FROM latest
GROUP BY patient_id
