WITH RECURSIVE places AS (SELECT * FROM code_lists WHERE kind = 'place'),
chains AS (
    SELECT code AS start, code, parent_code, category, [code] AS seen FROM places
    UNION ALL
    SELECT c.start, p.code, p.parent_code, p.category, list_append(c.seen, p.code)
    FROM chains AS c JOIN places AS p ON p.code = c.parent_code
    WHERE NOT list_contains(c.seen, p.code)
)
SELECT p.code AS place_code, p.name AS place, (max(len(seen)) - 1)::INT AS depth,
       arg_max(c.code, len(seen)) AS root_code,
       arg_min(c.code, len(seen)) FILTER (c.category = 'department') AS department_code,
       (SELECT count(*) FROM people JOIN chains AS below ON below.start = people.place_code
        WHERE below.code = p.code) AS residents,
       (SELECT count(*) FROM encounters JOIN people ON user_id = patient_id
        JOIN chains AS below ON below.start = people.place_code
        WHERE below.code = p.code) AS admissions
FROM places AS p JOIN chains AS c ON c.start = p.code
GROUP BY p.code, p.name
