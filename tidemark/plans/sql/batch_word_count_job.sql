-- Occurrences of each space-separated token.
WITH tokens AS (
    SELECT arrival_ts, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM text_feed
)
SELECT word, count(*) AS count FROM tokens GROUP BY word
