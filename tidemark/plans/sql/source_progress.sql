-- Hourly per-feed progress: last arrival, watermark, idleness, minimum active watermark.
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, arrival_ts, feed, p[1] AS sensor_id,
           TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), v AS (
    SELECT seq, feed, ts, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts FROM valid
), lim AS (
    SELECT date_trunc('hour', min(arrival_ts)) + INTERVAL 1 HOUR AS first_h,
           CASE WHEN max(arrival_ts) = date_trunc('hour', max(arrival_ts)) THEN max(arrival_ts)
                ELSE date_trunc('hour', max(arrival_ts)) + INTERVAL 1 HOUR END AS last_h
    FROM v
), hours AS (
    SELECT unnest(generate_series(first_h, last_h, INTERVAL 1 HOUR)) AS h FROM lim
), per_feed AS (
    SELECT h.h AS as_of, v.feed, max(v.arrival_ts) AS last_arrival,
           max(v.ts) * 1000 - 1 AS feed_watermark_ms
    FROM hours h JOIN v ON v.arrival_ts < h.h
    GROUP BY h.h, v.feed
), flagged AS (
    SELECT *, epoch_us(as_of) - epoch_us(last_arrival) > 10000000 AS idle FROM per_feed
)
SELECT as_of, feed, last_arrival, feed_watermark_ms, idle,
       min(feed_watermark_ms) FILTER (WHERE NOT idle) OVER (PARTITION BY as_of) AS min_active_watermark_ms
FROM flagged
