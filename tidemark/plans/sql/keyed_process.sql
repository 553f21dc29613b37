-- For each surge (a level of 90 or more), the readings of the same sensor that arrived after it and are later
-- by up to a minute, and their peak.  Readings count until the newest event time is 5 s past the minute; surges
-- for which the feed ends before that have no row.
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, p[1] AS sensor_id, TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), timed AS (
    SELECT *, max(ts) OVER (ORDER BY seq) AS newest FROM valid
)
SELECT s.sensor_id, s.seq, epoch_ms(s.ts * 1000) AS event_ts, CAST(s.vc AS BIGINT) AS level,
       count(r.seq) AS readings, CAST(max(r.vc) AS BIGINT) AS peak
FROM timed s LEFT JOIN timed r
  ON r.sensor_id = s.sensor_id AND r.seq > s.seq AND r.ts > s.ts AND r.ts <= s.ts + 60 AND r.newest < s.ts + 65
WHERE s.vc >= 90 AND s.ts + 65 <= (SELECT max(ts) FROM valid)
GROUP BY s.sensor_id, s.seq, s.ts, s.vc
