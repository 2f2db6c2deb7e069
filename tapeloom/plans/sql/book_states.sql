-- One complete factor row per instrument and time.
SELECT exchange, symbol, event_ts, mid_price, spread, imbalance_5
FROM stored_rows
WHERE event_ts IS NOT NULL AND mid_price IS NOT NULL AND spread IS NOT NULL AND imbalance_5 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, event_ts ORDER BY mid_price DESC, spread DESC, imbalance_5 DESC
) = 1
