SELECT kind AS dimension, code,
       CASE WHEN COLUMNS('name|legal_code|category') NOT IN ('None', 'nan', 'NAN', 'NaT')
           THEN COLUMNS('name|legal_code|category') END
FROM code_lists
WHERE kind IN ('office', 'contract', 'plan', 'action', 'specialty', 'destination', 'exam',
               'product', 'drug', 'diagnosis')
