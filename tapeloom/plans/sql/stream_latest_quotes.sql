SELECT exchange, symbol, msg_no, event_ts, bid, ask, count(*) OVER (PARTITION BY exchange, symbol) AS quotes
FROM feed_messages
WHERE "timestamp" > 0 AND bid > 0 AND ask > 0
QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY event_ts DESC, msg_no DESC) = 1
