-- One row per space-separated token of each line.
SELECT seq, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                        ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_feed
