WITH followed AS (
  SELECT *, lead(seq) OVER w AS then_seq, lead(amount) OVER w AS then_amount, lead(arrival_ts) OVER w AS then_at
  FROM card_feed WINDOW w AS (PARTITION BY account_id ORDER BY seq)
), judged AS (
  SELECT *, arrival_ts + INTERVAL 60 SECOND AS due,
    COALESCE(then_at < arrival_ts + INTERVAL 60 SECOND, false) AS soon
  FROM followed WHERE amount < 1.0 AND NOT isnan(amount)
), named AS (
  SELECT *, CASE WHEN soon AND then_amount > 500.0 AND NOT isnan(then_amount) THEN 'alerted'
                 WHEN soon THEN 'cleared'
                 WHEN (SELECT max(arrival_ts) FROM card_feed) >= due THEN 'expired' ELSE 'pending' END AS outcome
  FROM judged
)
SELECT seq, account_id, outcome, CASE WHEN soon THEN then_seq END AS next_seq,
  CASE WHEN soon THEN then_at WHEN outcome = 'expired' THEN due END AS ended_at
FROM named
