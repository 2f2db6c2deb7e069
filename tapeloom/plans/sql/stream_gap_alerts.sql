SELECT msg_no, exchange, symbol, sequence_number AS seq_id,
    lag(sequence_number) OVER arrival AS prev_seq_id, seq_id - prev_seq_id AS gap_size, receipt_ts
FROM feed_messages
WHERE channel = 'book'
WINDOW arrival AS (PARTITION BY exchange, symbol ORDER BY msg_no)
QUALIFY gap_size > 1 AND receipt_ts < lag(receipt_ts) OVER arrival + INTERVAL 5 SECOND
