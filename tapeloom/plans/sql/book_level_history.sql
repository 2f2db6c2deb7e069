WITH runs AS (
    SELECT exchange, symbol, side, price, amount, min(step) AS first_step, max(step) + 1 AS end_step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY exchange, symbol, side, price, amount ORDER BY step
        ) AS run
        FROM standing_levels
    )
    GROUP BY exchange, symbol, side, price, amount, run
)
SELECT r.exchange, r.symbol, side, price, a.msg_no AS from_msg_no, b.msg_no AS to_msg_no, amount,
    epoch_us(b.receipt_ts) - epoch_us(a.receipt_ts) AS lifetime_us
FROM runs r
JOIN replayed_messages a ON a.exchange = r.exchange AND a.symbol = r.symbol AND a.step = first_step
LEFT JOIN replayed_messages b ON b.exchange = r.exchange AND b.symbol = r.symbol AND b.step = end_step
