-- Space-separated token counts per 5 s of arrival time.
WITH tokens AS (
    SELECT arrival_ts, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM text_feed
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word,
       count(*) AS count
FROM (SELECT *, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000) AS ws FROM tokens)
GROUP BY ws, word
