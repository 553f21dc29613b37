-- Each click's running watermark (5 s delay) and how far behind it arrived.
WITH m AS (SELECT seq, timestamps, max(timestamps) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM click_log)
SELECT seq, timestamps AS event_ms, max_before - 5001 AS watermark_ms,
       CASE WHEN max_before IS NULL THEN NULL ELSE GREATEST(max_before - timestamps, 0) END AS behind_ms,
       COALESCE(timestamps <= max_before - 5001, false) AS is_late
FROM m
