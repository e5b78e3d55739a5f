WITH {{workbook_rows}},
{{record_views}},
typed AS (
    SELECT regexp_replace(upper(col['profesional'].text), '[ \t\r\n]+', ' ', 'g') AS typed_name,
           count(*) AS bookings
    FROM data_rows WHERE folder = 'bookings' AND sheet_no = 0 AND typed_name IS NOT NULL
    GROUP BY ALL
),
registered AS (
    SELECT user_id, trim(regexp_replace(upper(full_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM named_people WHERE len(main_codes) > 0
),
compared AS (
    SELECT typed_name, user_id, string_split(typed_name, ' ') AS words,
           substr(name, instr(name, words[1]) + length(words[1])) AS rest, CASE
               WHEN name = typed_name THEN 'exact'
               WHEN len(words) IN (2, 3) AND contains(rest, words[2])
                 OR len(words) IN (3, 4) AND contains(rest, words[3]) THEN 'words'
           END AS method
    FROM typed JOIN registered ON contains(name, split_part(typed_name, ' ', 1))
)
SELECT typed.typed_name, bookings, method, min(user_id) AS professional_id,
       count(user_id) AS candidates
FROM typed LEFT JOIN compared ON compared.typed_name = typed.typed_name AND method IS NOT NULL
GROUP BY typed.typed_name, bookings, method
QUALIFY row_number() OVER (PARTITION BY typed.typed_name ORDER BY method) = 1
