-- Sensor lines that are malformed or too far in time for a timestamp, with their seq.
WITH parsed AS (
    SELECT seq, line, string_split(line, ',') AS p FROM sensor_feed
)
SELECT seq, line FROM parsed
WHERE NOT COALESCE(len(p) >= 3 AND p[1] <> ''
                   AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
                   AND TRY_CAST(p[2] AS BIGINT) BETWEEN -9223372036000 AND 9223372036000
                   AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false)
