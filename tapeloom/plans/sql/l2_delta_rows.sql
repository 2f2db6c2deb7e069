SELECT msg_no, exchange, symbol, e.side, entry_no::INT AS entry_no, e.price, e.amount, checksum,
    sequence_number AS seq_id, event_ts, receipt_ts
FROM feed_messages JOIN book_entries e USING (msg_no)
WHERE NOT is_snapshot
