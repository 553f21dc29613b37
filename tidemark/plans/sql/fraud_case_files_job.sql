-- Each small-then-large alert with the account's other transactions of the 24 hours before.
WITH o AS (
    SELECT *, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_ts, lag(txn_id) OVER w AS prev_id
    FROM card_txns
    WINDOW w AS (PARTITION BY account_id ORDER BY seq, txn_id)
), alerts AS (
    SELECT * FROM o
    WHERE amount > 500 AND NOT isnan(amount) AND prev_amount < 1 AND epoch_us(ts) - epoch_us(prev_ts) < 60000000
), txns AS (
    SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns WHERE NOT isnan(amount)
)
SELECT a.account_id, a.seq AS large_seq, any_value(a.amount) AS large_amount, count(t.txn_id) AS prior_txns,
    COALESCE(sum(t.amount), 0) AS prior_spend, max(t.amount) AS prior_max
FROM alerts a LEFT JOIN txns t
    ON t.account_id = a.account_id AND t.txn_id NOT IN (a.txn_id, a.prev_id)
    AND t.ts < a.ts AND epoch_us(t.ts) >= epoch_us(a.ts) - 86400000000
GROUP BY a.account_id, a.seq
