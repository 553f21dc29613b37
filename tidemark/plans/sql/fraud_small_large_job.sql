-- A transaction under 1.00 directly followed within a minute by one over 500.00.
WITH o AS (
    SELECT *, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq
    FROM card_txns
    WINDOW w AS (PARTITION BY account_id ORDER BY seq, txn_id)
), alerts AS (
    SELECT DISTINCT account_id, prev_seq AS small_seq, prev_ts AT TIME ZONE 'UTC' AS small_ts,
           seq AS large_seq, ts AT TIME ZONE 'UTC' AS large_ts, amount AS large_amount
    FROM o
    WHERE amount > 500 AND prev_amount < 1 AND epoch_us(ts) - epoch_us(prev_ts) < 60000000
)
SELECT * FROM alerts
