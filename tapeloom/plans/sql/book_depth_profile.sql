WITH shapes AS (
    SELECT *, (best_bid + best_ask) / 2 AS mid,
        sum(amount) OVER (PARTITION BY msg_no, side ORDER BY level) AS cumulative
    FROM book_tops JOIN standing_levels USING (exchange, symbol, step)
    WHERE level <= 30
)
SELECT exchange, symbol, side, level, count(*) AS books, avg(amount) AS mean_amount,
    avg(cumulative) AS mean_cumulative_amount, avg(10000 * abs(price - mid) / mid) AS mean_distance_bps
FROM shapes
WHERE mid > 0
GROUP BY ALL
