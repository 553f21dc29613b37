-- Every valid reading classed against the watermark (3 s delay) and 2 s lateness.
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, arrival_ts, feed, p[1] AS sensor_id,
           TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), classified AS (
    SELECT seq, sensor_id, event_ms, ws_ms, wm AS watermark_ms,
           CASE WHEN wm IS NULL OR wm < ws_ms + 10000 - 1 THEN 'on_time'
                WHEN wm < ws_ms + 10000 - 1 + 2000 THEN 'late_accepted'
                ELSE 'too_late' END AS class
    FROM (SELECT seq, sensor_id, ts * 1000 AS event_ms,
                 (ts - (((ts % 10) + 10) % 10)) * 1000 AS ws_ms,
                 max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
          FROM valid)
)
SELECT seq, sensor_id, event_ms, epoch_ms(ws_ms) AS window_start, watermark_ms, class
FROM classified
