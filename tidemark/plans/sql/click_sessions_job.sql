WITH ordered AS (
  SELECT *, lag(timestamps) OVER (PARTITION BY "user" ORDER BY timestamps, seq) AS before FROM click_log
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR timestamps - before >= 1800000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY "user" ORDER BY timestamps, seq) AS session
  FROM ordered
)
SELECT "user", epoch_ms(min(timestamps)) AS session_start, epoch_ms(max(timestamps)) AS session_end,
  count(*) AS clicks, arg_min(url, (timestamps, seq)) AS entry_url, arg_max(url, (timestamps, seq)) AS exit_url
FROM numbered GROUP BY "user", session
