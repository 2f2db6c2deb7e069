SELECT exchange, symbol, side, amount, price, NULL::VARCHAR AS id, NULL::VARCHAR AS type,
    event_ts, receipt_ts, event_ts::DATE AS event_date
FROM screened_messages
WHERE channel = 'trades' AND reason IS NULL
