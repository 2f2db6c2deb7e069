WITH quotes AS (
    SELECT exchange, symbol, event_ts, arg_max(bid, msg_no) AS bid, arg_max(ask, msg_no) AS ask
    FROM feed_messages
    WHERE "timestamp" > 0 AND bid > 0 AND ask > 0
    GROUP BY ALL
), matched AS (
    SELECT t.*, CASE WHEN t.event_ts < q.event_ts + INTERVAL 5 SECOND THEN q END AS fresh
    FROM (SELECT * FROM feed_messages WHERE channel = 'trades' AND "timestamp" > 0) t
    ASOF LEFT JOIN quotes q ON t.exchange = q.exchange AND t.symbol = q.symbol AND t.event_ts >= q.event_ts
)
SELECT msg_no, exchange, symbol, event_ts, price, amount,
    fresh.event_ts AS quote_ts, fresh.bid AS bid, fresh.ask AS ask
FROM matched
