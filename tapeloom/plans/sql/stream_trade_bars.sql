SELECT exchange, symbol, date_trunc('minute', event_ts) AS bar_start,
    first(price ORDER BY event_ts, msg_no) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY event_ts, msg_no) AS close,
    count(*) AS trades, sum(amount) AS volume, sum(price * amount) / sum(amount) AS vwap
FROM feed_messages
WHERE "timestamp" > 0 AND price > 0 AND amount > 0
GROUP BY ALL
