-- One row per msg_id: the earliest delivery's partition, offset and uid, and the delivery count.
WITH r AS (
    SELECT partition, "offset", "timestamp", value,
           COALESCE(json_valid(value), false) AS parsed FROM pay_topic
), typed AS (
    SELECT *,
           parsed AND json_type(value) = 'OBJECT' AND json_type(value, '$.msg_name') = 'VARCHAR'
               AND json_type(value, '$.data') = 'OBJECT' AS envelope
    FROM r
), fields AS (
    SELECT *,
           json_extract_string(value, '$.msg_name') AS msg_name,
           json_extract_string(value, '$.data.msg_id') AS msg_id_text,
           json_extract_string(value, '$.data.itime') AS itime_text,
           json_extract_string(value, '$.data.rtime') AS rtime_text,
           json_extract_string(value, '$.data.uid') AS uid,
           json_extract_string(value, '$.data.address') AS address,
           json_extract_string(value, '$.data.phone') AS phone,
           json_extract_string(value, '$.data.email') AS email,
           COALESCE(list_bool_and([COALESCE(json_type(value, '$.data.' || f) = 'VARCHAR', false) for f in
               ['msg_id', 'address', 'sdk_type', 'itime', 'phone', 'email', 'app_key', 'uid',
                'remote_ip', 'rtime']]), false) AS all_strings
    FROM typed WHERE envelope
), valid AS (
    SELECT partition, "offset", "timestamp", CAST(msg_id_text AS BIGINT) AS msg_id, uid, address,
           STRPTIME(itime_text, '%Y-%m-%d %H:%M:%S') AS itime,
           CAST(TRY_STRPTIME(rtime_text, '%Y-%m-%d') AS DATE) AS rtime,
           COALESCE(regexp_full_match(phone, '1[3578][0-9]{9}'), false) AS phone_ok,
           COALESCE(regexp_full_match(email, '[2468][1357][0-9]{5}@[A-Za-z0-9.-]+'), false) AS email_ok
    FROM fields
    WHERE msg_name = 'pay_log' AND all_strings
      AND regexp_full_match(msg_id_text, '[0-9]+') AND TRY_CAST(msg_id_text AS BIGINT) IS NOT NULL
      AND regexp_full_match(itime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND TRY_STRPTIME(itime_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY "timestamp", partition, "offset") AS rn,
           count(*) OVER (PARTITION BY msg_id) AS deliveries
    FROM valid
)
SELECT msg_id, partition, "offset", uid, deliveries FROM ranked WHERE rn = 1
