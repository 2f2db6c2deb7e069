WITH kept AS (
    SELECT table_name = 'alder_factors' AS is_alder, symbol, event_ts, best_bid, best_ask
    FROM stored_rows
    WHERE event_ts IS NOT NULL AND best_bid > 0 AND best_ask > 0
    QUALIFY row_number() OVER (
        PARTITION BY table_name, symbol, event_ts ORDER BY best_bid DESC, best_ask
    ) = 1
), paired AS (
    SELECT a.symbol, greatest(a.best_bid - b.best_ask, b.best_bid - a.best_ask) AS edge,
        a.event_ts < b.event_ts + INTERVAL 5 SECOND AS is_fresh
    FROM kept a ASOF JOIN kept b
        ON a.symbol = b.symbol AND a.is_alder = (NOT b.is_alder) AND a.event_ts >= b.event_ts
)
SELECT symbol, count(*) AS pairs, count(*) FILTER (edge > 0 AND is_fresh) AS fresh_signals,
    count(*) FILTER (edge > 0 AND NOT is_fresh) AS stale_signals,
    max(edge) FILTER (edge > 0 AND is_fresh) AS max_fresh_edge
FROM paired
GROUP BY ALL
