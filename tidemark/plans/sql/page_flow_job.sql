-- Moves between pages within a visit; clicks sent again count once, visits end after 30 idle minutes.
WITH once AS (
  SELECT "user", url, timestamps, min(seq) AS seq FROM click_log GROUP BY ALL
), moves AS (
  SELECT "user", split_part(url, '?', 1) AS to_page, lag(split_part(url, '?', 1)) OVER w AS from_page,
    timestamps - lag(timestamps) OVER w AS idle
  FROM once WINDOW w AS (PARTITION BY "user" ORDER BY timestamps, seq)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT "user") AS users
FROM moves WHERE idle < 1800000 GROUP BY ALL
