-- Per hour of click time, the two most-clicked URLs over all clicks.
WITH c AS (
    SELECT seq, url, timestamps - (((timestamps % 3600000) + 3600000) % 3600000) AS ws
    FROM click_log
), counted AS (
    SELECT ws, url, count(*) AS clicks FROM c
    GROUP BY ws, url
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ws ORDER BY clicks DESC, url ASC) AS rank FROM counted
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, clicks
FROM ranked WHERE rank <= 2
