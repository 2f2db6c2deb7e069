-- The level of each entry among which the distinct ones are estimated.
SELECT exchange, symbol, period, list(level) AS levels
FROM (
    SELECT exchange, symbol, unnest([receipt_ts::DATE::VARCHAR, 'all']) AS period, e.side || e.price AS level
    FROM feed_messages JOIN book_entries e USING (msg_no)
    WHERE channel = 'book' AND e.amount > 0
)
GROUP BY ALL
