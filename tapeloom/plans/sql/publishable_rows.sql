-- The trade and ticker rows that are published, with the number of their message.
SELECT channel, msg_no, exchange, symbol, side, price, amount, bid, ask, last_price AS last, event_ts, receipt_ts
FROM screened_messages
WHERE reason IS NULL AND channel <> 'book'
