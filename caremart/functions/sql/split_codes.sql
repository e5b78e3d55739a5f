-- Spark SQL.
CREATE TEMPORARY FUNCTION split_codes(list STRING)
RETURNS TABLE (code BIGINT)
COMMENT 'Each code of a comma-separated list once. Items that are not 1 to 18 digits are ignored.'
RETURN
    SELECT DISTINCT try_cast(col AS BIGINT)
    FROM explode(split(list, ','))
    WHERE col RLIKE r'\A[ \t\r\n]*[0-9]{1,18}[ \t\r\n]*\z'
