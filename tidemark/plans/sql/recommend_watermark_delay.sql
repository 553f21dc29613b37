-- Smallest whole-second delays keeping each share of readings from being behind.
WITH parsed AS (
    SELECT seq, arrival_ts, feed, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT seq, arrival_ts, feed, p[1] AS sensor_id,
           TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
    FROM parsed
    WHERE len(p) >= 3 AND p[1] <> ''
      AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
      AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
), behind AS (
    SELECT GREATEST(COALESCE(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS behind_s FROM valid
), hist AS (
    SELECT behind_s, count(*) AS n FROM behind GROUP BY behind_s
), cum AS (
    SELECT behind_s, sum(n) OVER (ORDER BY behind_s) AS cum, sum(n) OVER () AS total FROM hist
), shares AS (
    SELECT * FROM (VALUES (0.5, 500000), (0.9, 900000), (0.99, 990000), (0.999, 999000)) t(share, ppm)
)
SELECT CAST(s.share AS DOUBLE) AS share, CAST(min(c.behind_s) AS BIGINT) AS delay_s,
       CAST(max(c.total) AS BIGINT) AS rows
FROM shares s JOIN cum c ON c.cum * 1000000 >= s.ppm * c.total
GROUP BY s.share
