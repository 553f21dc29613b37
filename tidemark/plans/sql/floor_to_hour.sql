-- Transaction times truncated to the hour.
SELECT txn_id, ts AT TIME ZONE 'UTC' AS ts, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_ts
FROM card_txns
