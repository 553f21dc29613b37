-- Per 10 s window, the two most-clicked URLs; clicks of closed windows dropped.
WITH c AS (
    SELECT seq, url, timestamps - (((timestamps % 10000) + 10000) % 10000) AS ws, max(timestamps) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM click_log
), counted AS (
    SELECT ws, url, count(*) AS clicks FROM c
    WHERE max_before IS NULL OR max_before < ws + 10000
    GROUP BY ws, url
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ws ORDER BY clicks DESC, url ASC) AS rank FROM counted
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, clicks
FROM ranked WHERE rank <= 2
