WITH moves AS (
    SELECT *, ln(mid / lag(mid) OVER in_time) AS r
    FROM positive_mids
    WINDOW in_time AS (PARTITION BY exchange, symbol ORDER BY event_ts)
    QUALIFY event_ts < lag(event_ts) OVER in_time + INTERVAL 5 SECOND
)
SELECT exchange, symbol, date_trunc('hour', event_ts) AS hour_start, count(*) AS "returns",
    10000 * sqrt(sum(r * r)) AS volatility_bps, 10000 * max(abs(r)) AS max_move_bps
FROM moves
GROUP BY ALL
