SELECT exchange, symbol, width_seconds, time_bucket(to_seconds(width_seconds), event_ts) AS bar_start,
    first(price ORDER BY event_ts, receipt_ts NULLS FIRST, price) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY event_ts, receipt_ts NULLS FIRST, price) AS close,
    count(*) AS trades, sum(amount) AS volume,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buy_volume,
    sum(price * amount) / sum(amount) AS vwap
FROM (SELECT *, unnest([1, 60, 3600]) AS width_seconds FROM usable_trades)
GROUP BY ALL
