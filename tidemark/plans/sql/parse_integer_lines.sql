-- Integer lines as 32-bit values; anything but an optional sign and digits is rejected.
SELECT seq, feed,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value,
       COALESCE(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)
           AS is_valid
FROM number_feed
