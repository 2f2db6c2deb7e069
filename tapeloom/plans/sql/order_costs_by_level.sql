-- The costs of market orders, from the share of each level that an order takes.
WITH sweeps AS (
    SELECT *, least(price * amount, greatest(notional - coalesce(sum(price * amount) OVER (
        PARTITION BY exchange, symbol, step, side, notional ORDER BY level
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 0)) AS spent
    FROM (SELECT *, unnest([1000, 10000, 100000]::BIGINT[]) AS notional FROM standing_levels WHERE price > 0)
), orders AS (
    SELECT exchange, symbol, step, if(side = 'ask', 'buy', 'sell') AS order_side, notional,
        (best_bid + best_ask) / 2 AS mid, sum(spent) AS spent, sum(spent / price) AS traded
    FROM sweeps JOIN book_tops USING (exchange, symbol, step)
    WHERE 0 < best_bid AND best_bid < best_ask
    GROUP BY ALL
)
SELECT exchange, symbol, order_side AS side, notional, count(*) AS books, count(cost) AS filled,
    avg(cost) AS mean_cost_bps, max(cost) AS max_cost_bps
FROM (
    SELECT *, if(notional - spent <= 1e-9 * notional, 10000 * abs(spent / traded - mid) / mid, NULL) AS cost
    FROM orders
)
GROUP BY ALL
