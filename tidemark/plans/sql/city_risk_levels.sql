-- Per city and 10 s window sliding by 5 s: case sum, its level, ts of the last arrival.
WITH w AS (
    SELECT city_code, cases, seq, ts, ts - (((ts % 5) + 5) % 5) - 5 * k AS ws
    FROM case_reports, (VALUES (0), (1)) t(k)
    WHERE cases IS NOT NULL
)
SELECT city_code, epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 10) * 1000) AS window_end,
       CAST(sum(cases) AS BIGINT) AS cases_sum,
       CAST(CASE WHEN sum(cases) > 50 THEN 2 WHEN sum(cases) > 10 THEN 1 ELSE 0 END AS INTEGER) AS level,
       arg_max(ts, seq) AS last_ts
FROM w
GROUP BY city_code, ws
