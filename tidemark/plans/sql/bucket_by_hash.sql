-- Bucket = (31-polynomial hash of the user's UTF-16 code units, sign bit cleared) mod 8.
WITH units AS (
    SELECT seq, "user",
           flatten(list_transform(string_split("user", ''), lambda ch:
               CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)]
                    ELSE [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
               END)) AS u
    FROM click_log
)
SELECT seq, "user",
       CAST((list_reduce(u, lambda h, c: (h * 31 + c) % 4294967296, CAST(0 AS BIGINT)) & 2147483647) % 8
            AS INTEGER) AS bucket
FROM units
