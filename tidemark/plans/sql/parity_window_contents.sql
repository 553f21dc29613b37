-- Valid integers keyed by value % 2 (sign kept), listed per 10 s window of their own time.
WITH v AS (
    SELECT seq, CAST(line AS INTEGER) AS value FROM number_feed
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
SELECT CAST(value % 2 AS INTEGER) AS parity, epoch_ms(ws * 1000) AS window_start,
       epoch_ms((ws + 10) * 1000) AS window_end, count(*) AS row_count,
       list(value ORDER BY seq) AS values
FROM (SELECT *, CAST(value AS BIGINT) - (((CAST(value AS BIGINT) % 10) + 10) % 10) AS ws FROM v)
GROUP BY value % 2, ws
