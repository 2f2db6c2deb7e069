-- The level rows that ingestion stores, with the number of their message.
WITH shown AS (
    SELECT msg_no, side, price, amount FROM delta_entries WHERE passes
    UNION ALL
    SELECT msg_no, side, price, amount
    FROM replayed_messages JOIN standing_levels USING (exchange, symbol, step)
    WHERE is_snapshot AND level <= 30
)
SELECT msg_no, exchange, symbol, side, price, amount, checksum, sequence_number AS seq_id, is_snapshot,
    if(is_snapshot, 'snapshot', 'delta') AS type,
    if(is_snapshot, book_ts, event_ts) AS event_ts,
    receipt_ts
FROM shown JOIN replayed_messages USING (msg_no)
WHERE exchange IN ('alder', 'birch') AND (is_snapshot OR "timestamp" IS NOT NULL)
