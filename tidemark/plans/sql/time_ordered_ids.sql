-- Time-ordered ids: ms since 2018-07-03 shifted by 22, datacenter 1, worker 2, counter.
SELECT txn_id, seq,
       ((epoch_us(ts) // 1000 - 1530607760000) << 22) | (1 << 17) | (2 << 12)
       | (row_number() OVER (PARTITION BY epoch_us(ts) // 1000 ORDER BY seq, txn_id) - 1) AS row_id
FROM card_txns
