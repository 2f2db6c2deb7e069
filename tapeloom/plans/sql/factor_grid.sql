SELECT exchange, symbol, grid_ts, event_ts AS factor_ts, mid_price, spread, imbalance_5
FROM (SELECT *, date_trunc('second', event_ts) + to_seconds(unnest(range(6))) AS grid_ts FROM book_states)
WHERE event_ts <= grid_ts AND event_ts > grid_ts - INTERVAL 5 SECOND
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY exchange, symbol, grid_ts)
