SELECT exchange, symbol, e.side, e.price, count(*) AS updates,
    sum(count(*)) OVER (PARTITION BY exchange, symbol)::BIGINT AS instrument_updates
FROM feed_messages JOIN book_entries e USING (msg_no)
WHERE NOT is_snapshot
GROUP BY exchange, symbol, e.side, e.price
QUALIFY 200 * updates >= instrument_updates
