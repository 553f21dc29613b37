-- Bucket = key mod 2, never negative.
SELECT key, value, seq, CAST(((key % 2) + 2) % 2 AS INTEGER) AS bucket FROM keyed_values
