-- The highest positive mid price per instrument and time.
SELECT exchange, symbol, event_ts, max(mid_price) AS mid
FROM stored_rows
WHERE event_ts IS NOT NULL AND mid_price > 0
GROUP BY ALL
