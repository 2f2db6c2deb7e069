WITH kept AS (
    SELECT * FROM stored_rows
    WHERE event_ts IS NOT NULL AND mid_price > 0 AND imbalance_5 BETWEEN -1 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, event_ts ORDER BY mid_price DESC, imbalance_5 DESC
    ) = 1
), moves AS (
    SELECT *, 10000 * (lead(mid_price) OVER in_time / mid_price - 1) AS r
    FROM kept
    WINDOW in_time AS (PARTITION BY exchange, symbol ORDER BY event_ts)
    QUALIFY lead(event_ts) OVER in_time < event_ts + INTERVAL 5 SECOND
)
SELECT exchange, least(floor((imbalance_5 + 1) * 5), 9)::INT AS band, count(*) AS samples,
    count(*) FILTER (r > 1e-5) AS rises, count(*) FILTER (r < -1e-5) AS falls, avg(r) AS mean_return_bps
FROM moves
GROUP BY ALL
