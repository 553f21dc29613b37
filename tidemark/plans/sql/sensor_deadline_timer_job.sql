-- Sensors whose absolute 5000 ms deadline is reached by the final watermark (2 s delay).
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, arrival_ts, feed, p[1] AS sensor_id,
           TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
)
SELECT sensor_id, CAST(5000 AS BIGINT) AS deadline_ms, min(seq) AS first_seq
FROM valid
GROUP BY sensor_id
HAVING 5000 <= (SELECT max(ts) * 1000 - 2001 FROM valid)
