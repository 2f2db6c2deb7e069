SELECT channel, msg_no, exchange, symbol, receipt_ts
FROM feed_messages
WHERE exchange = 'alder' AND symbol IN ('BTC-USDT', 'ETH-USDT')
