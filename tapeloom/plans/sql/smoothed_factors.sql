WITH used AS (
    SELECT * FROM stored_rows
    WHERE event_ts IS NOT NULL AND mid_price IS NOT NULL AND imbalance_5 IS NOT NULL
), weighted AS (
    SELECT exchange, symbol, m.event_ts, mid_price, imbalance_5,
        pow(0.5, (epoch_us(m.event_ts) - epoch_us(used.event_ts)) / 1e7) AS w
    FROM (SELECT DISTINCT exchange, symbol, event_ts FROM used) m JOIN used USING (exchange, symbol)
    WHERE used.event_ts <= m.event_ts
)
SELECT exchange, symbol, event_ts, sum(w * mid_price) / sum(w) AS smooth_mid,
    sum(w * imbalance_5) / sum(w) AS smooth_imbalance, sum(w) AS weight
FROM weighted
GROUP BY ALL
