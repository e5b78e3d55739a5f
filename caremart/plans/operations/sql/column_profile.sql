WITH cells AS (
    SELECT 'people' AS table_name, column_name, value FROM people
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        document_type, document_number, given_name_1, given_name_2, family_name_1, family_name_2,
        sex, mobile, phone))
    UNION ALL
    SELECT 'care_events', column_name, value FROM care_events
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        illness, care_plan, concept, social_diagnosis, note))
    UNION ALL
    SELECT 'chart_values', column_name, value FROM chart_values
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (section, value_text))
    UNION ALL
    SELECT 'dispensations', column_name, value FROM dispensations
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, note))
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value IN ('None', 'nan', 'NAN', 'NaT')) AS sentinel_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY ALL
