-- The stored trades with a time and a positive price and amount.
SELECT exchange, symbol, lower(side) AS side, price, amount, event_ts, receipt_ts
FROM stored_rows
WHERE datatype = 'trades' AND event_ts IS NOT NULL AND price > 0 AND amount > 0
