SELECT exchange, symbol, m.event_ts, count(*) AS trades, sum(amount) AS volume,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buy_volume,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS sell_volume,
    sum(price * amount) / sum(amount) AS vwap
FROM (SELECT DISTINCT exchange, symbol, event_ts FROM usable_trades) m
JOIN usable_trades t USING (exchange, symbol)
WHERE t.event_ts <= m.event_ts AND t.event_ts > m.event_ts - INTERVAL 60 SECOND
GROUP BY ALL
