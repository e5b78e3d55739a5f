WITH {{record_views}},
names AS (
    SELECT user_id,
           trim(regexp_replace(nfc_normalize(full_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM named_people
)
SELECT user_id, upper(name) AS upper_name,
       regexp_replace(strip_accents(replace(name, 'ñ', 'ni')), '[^\x00-\x7F]', '', 'g')
           AS ascii_name,
       coalesce(array_to_string([
           if(letter IN ('ñ', 'Ñ'), letter, strip_accents(letter))
           FOR letter IN regexp_extract_all(name, '.\pM*')
       ], ''), '') AS unaccented_name,
       upper(name[1]) || lower(name[2:]) AS capitalised_name
FROM names
