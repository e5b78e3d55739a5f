-- DuckDB has no look-behind, so a negated 'controlado' is struck out before searching.
WITH written AS (
    SELECT event_id, patient_id,
           [lower(t) FOR t IN [concept, care_plan, illness] IF t IS NOT NULL] AS texts
    FROM care_events
)
SELECT event_id, patient_id,
       upper(list_any_value([nullif(regexp_extract(t,
           'gold\s+(?:de\s+grado\s+)?(?:grado\s+)?[0-9]*([a-e])', 1), '') FOR t IN texts])) AS gold,
       list_any_value([nullif(regexp_extract(t,
           'mmrc(?: [\pL\pN_]+ )*([0-9]+(?:[/-][0-9]+)*)', 1), '') FOR t IN texts]) AS dyspnoea,
       list_bool_or([regexp_matches(t, 'exacerbaci[oó]n') FOR t IN texts]) AS exacerbation,
       list_bool_or([regexp_matches(replace(t, 'no controlad', 'no xontrolad'),
           'asma(?:\s*[\pL\pN_]+ )*\s?controlad[ao]') FOR t IN texts]) AS asthma_controlled,
       list_bool_or([regexp_matches(t,
           '(?:^|\s)suspensi[oó]n(?: [\pL\pN_]+ )*ox[ií]geno') FOR t IN texts]) AS oxygen_suspended
FROM written
WHERE len(texts) > 0
