SELECT exchange, symbol,
    max(event_ts) FILTER (channel = 'book') AS max_l2_ts,
    max(event_ts) FILTER (channel = 'trades') AS max_trade_ts,
    date_sub('millisecond', max_trade_ts, max_l2_ts) AS lag_ms,
    CASE
        WHEN max_l2_ts IS NULL THEN 'no_book'
        WHEN max_trade_ts IS NULL THEN 'no_trades'
        WHEN lag_ms >= 5000 THEN 'trades_behind'
        WHEN lag_ms <= -5000 THEN 'book_behind'
        ELSE 'aligned'
    END AS status
FROM feed_messages
WHERE channel <> 'ticker' AND "timestamp" > 0
GROUP BY exchange, symbol
