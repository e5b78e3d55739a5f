WITH {{record_views}},
consultations AS (
    SELECT e.*, value_text AS consultation_type
    FROM admitted_events AS e
    LEFT JOIN chart_values AS v
        ON v.event_id = e.event_id AND section = 'custom'
        AND form_code IN (52, 54) AND item_code = 1
    WHERE contract_code IN (57, 77, 91, 92, 101) AND illness IS NOT NULL
)
SELECT 'medical' AS block, c.event_id, c.patient_id, c.recorded_at, specialty, illness, care_plan,
       coalesce(value_text, concept, social_diagnosis) AS analysis, consultation_type
FROM consultations AS c
LEFT JOIN chart_values AS v ON v.event_id = c.event_id AND section = 'custom'
    AND (form_code IN (70, 53, 146, 110) AND item_code = 1 OR form_code = 293 AND item_code = 5)
WHERE regexp_matches(lower(specialty),
    'medicina (general|interna|familiar)|(psiqu|ger|fis|ped)iatr.a|(neuro|neumo|cardio)log.a'
    || '|ortopedia|nutrici.n|cuidados.*pal.ativos|trabajo.*social')
UNION
SELECT 'psychology', c.event_id, c.patient_id, c.recorded_at, specialty, illness, care_plan,
       value_text, consultation_type
FROM consultations AS c
LEFT JOIN chart_values AS v
    ON v.event_id = c.event_id AND section = 'custom' AND form_code = 147 AND item_code = 1
WHERE regexp_matches(lower(specialty), 'psicolog.a')
