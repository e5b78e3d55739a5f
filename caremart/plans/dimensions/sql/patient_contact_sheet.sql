SELECT user_id, row_number() OVER (ORDER BY user_id) AS line_no,
       coalesce(mobile, list_max([c.address FOR c IN contacts IF c.kind = 'CEL'])) AS mobile,
       coalesce(phone, list_max([c.address FOR c IN contacts IF c.kind = 'TELF'])) AS phone,
       list_max([c.address FOR c IN contacts IF c.kind = 'EMAIL']) AS email,
       if(name LIKE '%-%', trim(regexp_replace(name, '-[^-]*$', ''), E' \t\r\n'), name)
           AS neighbourhood,
       trim(regexp_extract(name, '-([^-]*)$', 1), E' \t\r\n') AS locality,
       if(name LIKE '%-%', trim(split_part(name, '-', 1), E' \t\r\n'), name) AS short_name
FROM people LEFT JOIN code_lists ON kind = 'place' AND code = place_code
WHERE document_type <> 'NIT'
