-- Spells of more than 10 s without a valid line, per feed; the last may be open.
WITH parsed AS (
    SELECT feed, arrival_ts, string_split(line, ',') AS p FROM sensor_feed
), valid AS (
    SELECT feed, arrival_ts FROM parsed
    WHERE COALESCE(len(p) >= 3 AND p[1] <> ''
                   AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
                   AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false)
), gaps AS (
    SELECT feed, arrival_ts AS last_arrival, lead(arrival_ts) OVER (PARTITION BY feed ORDER BY arrival_ts) AS resumed_at
    FROM valid
)
SELECT feed, last_arrival AT TIME ZONE 'UTC' AS last_arrival, resumed_at AT TIME ZONE 'UTC' AS resumed_at FROM gaps
WHERE epoch_us(COALESCE(resumed_at, (SELECT max(arrival_ts) FROM sensor_feed))) - epoch_us(last_arrival) > 10000000
