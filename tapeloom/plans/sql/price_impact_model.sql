WITH spans AS (
    SELECT exchange, symbol, event_ts AS start_ts, lead(event_ts) OVER in_time AS end_ts,
        10000 * (lead(mid) OVER in_time / mid - 1) AS y
    FROM positive_mids
    WINDOW in_time AS (PARTITION BY exchange, symbol ORDER BY event_ts)
    QUALIFY end_ts < start_ts + INTERVAL 5 SECOND
), points AS (
    SELECT s.exchange, s.symbol, start_ts, y,
        coalesce(sum(CASE lower(side) WHEN 'buy' THEN amount WHEN 'sell' THEN -amount END), 0) AS x
    FROM spans s
    LEFT JOIN (SELECT * FROM stored_rows WHERE datatype = 'trades' AND amount > 0) t
        ON s.exchange = t.exchange AND s.symbol = t.symbol AND event_ts >= start_ts AND event_ts < end_ts
    GROUP BY ALL
)
SELECT exchange, symbol, count(*) AS samples,
    CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY ALL
