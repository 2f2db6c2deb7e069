-- The moves of the mid price that the direction model scores, with the imbalance as its baseline.
SELECT exchange, symbol, event_ts, lead(mid_price) OVER in_time > mid_price AS went_up, imbalance_5
FROM (
    SELECT DISTINCT ON (exchange, symbol, event_ts) *
    FROM stored_rows
    WHERE mid_price > 0 AND imbalance_5 IS NOT NULL AND event_ts >= TIMESTAMP '2025-03-06'
    ORDER BY mid_price DESC, imbalance_5 DESC
)
WINDOW in_time AS (PARTITION BY exchange, symbol ORDER BY event_ts)
QUALIFY lead(event_ts) OVER in_time < event_ts + INTERVAL 5 SECOND
    AND abs(lead(mid_price) OVER in_time - mid_price) > 1e-9 * mid_price
