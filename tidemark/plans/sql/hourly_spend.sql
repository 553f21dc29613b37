-- Total spend per account and hour of transaction time.
WITH parts AS (
    SELECT partition, "offset", value, string_split(value, ',') AS f FROM txn_topic
), decoded AS (
    SELECT partition, "offset",
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS amt,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S.%g') END AS t,
           len(f) AS nf
    FROM parts
), checked AS (
    SELECT *, COALESCE(nf >= 3 AND a IS NOT NULL AND amt IS NOT NULL AND t IS NOT NULL, false) AS ok
    FROM decoded
)
SELECT a AS account_id, date_trunc('hour', t) AS log_ts, CAST(sum(amt) AS BIGINT) AS amount
FROM checked WHERE ok
GROUP BY a, date_trunc('hour', t)
