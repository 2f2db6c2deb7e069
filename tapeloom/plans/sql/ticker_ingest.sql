SELECT exchange, symbol, bid, ask, last_price AS last, event_ts, receipt_ts, event_ts::DATE AS event_date
FROM screened_messages
WHERE channel = 'ticker' AND reason IS NULL
