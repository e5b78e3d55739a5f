-- Spark SQL.
CREATE TEMPORARY FUNCTION split_list(list STRING, separator STRING DEFAULT ',')
RETURNS TABLE (position INT, item STRING)
COMMENT 'The trimmed items between the matches of a pattern, numbered from 1, without empty ones.'
RETURN
    SELECT pos + 1, btrim(col, ' \t\r\n')
    FROM posexplode(split(list, separator))
    WHERE btrim(col, ' \t\r\n') <> ''
