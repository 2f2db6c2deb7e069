SELECT exchange, symbol, side, level, price, amount
FROM standing_levels JOIN (
    SELECT exchange, symbol, max(step) AS step
    FROM replayed_messages
    WHERE receipt_ts <= TIMESTAMP '2025-03-10 00:30:00'
    GROUP BY ALL
) USING (exchange, symbol, step)
