-- One alert per transaction.
SELECT account_id AS id, txn_id, seq FROM card_txns
