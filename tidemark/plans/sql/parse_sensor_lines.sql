-- Every sensor line typed, with nulls and is_valid = false for malformed lines.
WITH parsed AS (
    SELECT seq, string_split(line, ',') AS p FROM sensor_feed
), checked AS (
    SELECT seq, p,
           COALESCE(len(p) >= 3 AND p[1] <> ''
                    AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
                    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                    AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false) AS ok
    FROM parsed
)
SELECT seq,
       CASE WHEN ok THEN p[1] END AS sensor_id,
       CASE WHEN ok THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
       CASE WHEN ok THEN TRY_CAST(p[3] AS INTEGER) END AS vc,
       ok AS is_valid
FROM checked
