WITH books AS (
    SELECT DISTINCT ON (exchange, symbol, event_ts) exchange, symbol, event_ts, best_bid, best_ask,
        event_ts + INTERVAL 5 SECOND AS stale_ts
    FROM stored_rows
    WHERE best_bid > 0 AND best_ask >= best_bid
    ORDER BY best_bid DESC, best_ask DESC
), matched AS (
    SELECT *, event_ts < stale_ts AS is_fresh
    FROM usable_trades ASOF LEFT JOIN books USING (exchange, symbol, event_ts)
)
SELECT exchange, symbol, count(*) AS trades, count(*) FILTER (is_fresh) AS compared,
    count(*) FILTER (is_fresh AND price > best_ask) AS above_ask,
    count(*) FILTER (is_fresh AND price < best_bid) AS below_bid,
    10000 * max(CASE
        WHEN price > best_ask THEN price / best_ask - 1
        WHEN price < best_bid THEN 1 - price / best_bid
    END) FILTER (is_fresh) AS max_excess_bps
FROM matched
GROUP BY ALL
