-- Per sensor and 5 s of arrival time: level sum and ts of the last arrival.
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
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, arg_max(ts, seq) AS last_ts
FROM (SELECT *, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000) AS ws FROM valid)
GROUP BY sensor_id, ws
