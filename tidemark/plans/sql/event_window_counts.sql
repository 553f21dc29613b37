-- Per sensor and 10 s event-time window, the number of valid readings.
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
SELECT sensor_id, epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 10) * 1000) AS window_end,
       count(*) AS row_count
FROM (SELECT *, ts - (((ts % 10) + 10) % 10) AS ws FROM valid)
GROUP BY sensor_id, ws
