-- Per key, the average of each two consecutive values by seq, truncated toward zero.
WITH n AS (
    SELECT key, seq, value, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS g
    FROM keyed_values
), g AS (
    SELECT key, g, max(seq) AS last_seq, sum(value) AS s, count(*) AS c FROM n GROUP BY key, g
)
SELECT key, CAST(g AS BIGINT) AS group_index, last_seq,
       CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS BIGINT) AS avg
FROM g WHERE c = 2
