WITH levels AS (
    SELECT msg_no, side, price, arg_max(amount, entry_no) AS amount FROM book_entries GROUP BY ALL
)
SELECT msg_no, exchange, symbol, l.side,
    row_number() OVER (PARTITION BY msg_no, l.side ORDER BY if(l.side = 'bid', -l.price, l.price))::INT
        AS level,
    l.price, l.amount, checksum, sequence_number AS seq_id,
    CASE WHEN "timestamp" <> 0 THEN event_ts ELSE receipt_ts END AS event_ts, receipt_ts
FROM feed_messages JOIN levels l USING (msg_no)
WHERE is_snapshot AND l.amount > 0
QUALIFY level <= 30
