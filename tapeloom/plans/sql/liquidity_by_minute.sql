-- The points that are clustered into regimes.
SELECT exchange, symbol, date_trunc('minute', event_ts) AS minute_start,
    avg(10000 * spread / mid_price) AS spread_bps,
    avg(abs(imbalance_5)) AS abs_imbalance,
    10000 * (max(mid_price) / min(mid_price) - 1) AS range_bps
FROM stored_rows
WHERE event_ts IS NOT NULL AND spread IS NOT NULL AND imbalance_5 IS NOT NULL AND mid_price > 0
GROUP BY ALL
