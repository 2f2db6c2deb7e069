WITH seconds AS (
    SELECT table_name, symbol, epoch(date_trunc('second', event_ts))::BIGINT AS s,
        last(mid_price ORDER BY event_ts, mid_price) AS mid
    FROM stored_rows
    WHERE event_ts IS NOT NULL AND mid_price > 0
    GROUP BY ALL
), moves AS (
    SELECT b.table_name, b.symbol, b.s, ln(b.mid / a.mid) AS r
    FROM seconds a JOIN seconds b ON a.table_name = b.table_name AND a.symbol = b.symbol AND a.s + 1 = b.s
)
SELECT symbol, (b.s - a.s)::INT AS lag_seconds, count(*) AS pairs,
    CASE WHEN count(*) >= 3 AND least(stddev_pop(a.r), stddev_pop(b.r)) >= 1e-12 THEN corr(a.r, b.r) END
        AS correlation
FROM moves a JOIN moves b USING (symbol)
WHERE a.table_name = 'alder_factors' AND b.table_name = 'birch_factors' AND abs(b.s - a.s) <= 5
GROUP BY ALL
