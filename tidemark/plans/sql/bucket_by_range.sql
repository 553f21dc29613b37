-- Bucket 0 up to 9, 1 for 10 to 99, else 2.
SELECT key, value, seq,
       CAST(CASE WHEN value <= 9 THEN 0 WHEN value <= 99 THEN 1 ELSE 2 END AS INTEGER) AS bucket
FROM keyed_values
