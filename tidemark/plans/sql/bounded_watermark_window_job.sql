-- Per sensor 10 s windows; a row is dropped when an earlier row reached its window end + 3 s.
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, arrival_ts, feed, p[1] AS sensor_id,
           TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), marked AS (
    SELECT *, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM valid
), kept AS (
    SELECT * FROM marked
    WHERE max_before IS NULL
       OR max_before < (ts - (((ts % 10) + 10) % 10) + 10) * 1000 + 3000
)
SELECT sensor_id, epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 10) * 1000) AS window_end,
       count(*) AS row_count,
       list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM (SELECT *, ts - (((ts % 10) + 10) % 10) AS ws FROM kept)
GROUP BY sensor_id, ws
