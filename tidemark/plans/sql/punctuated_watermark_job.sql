-- Progress advanced only by marker clicks (user 'probe'), to the marker's time minus 1 ms.
WITH m AS (
    SELECT seq, "user", timestamps,
           max(CASE WHEN "user" = 'probe' THEN timestamps - 1 END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ms
    FROM click_log
)
SELECT seq, "user", timestamps AS event_ms, progress_ms,
       COALESCE(timestamps <= progress_ms, false) AS is_behind
FROM m
