-- Each replayed message with the best levels and the top-five volumes after it.
SELECT *
FROM replayed_messages LEFT JOIN (
    SELECT exchange, symbol, step,
        max(price) FILTER (side = 'bid') AS best_bid,
        min(price) FILTER (side = 'ask') AS best_ask,
        sum(amount) FILTER (side = 'bid' AND level = 1) AS bid_amount,
        sum(amount) FILTER (side = 'ask' AND level = 1) AS ask_amount,
        sum(amount) FILTER (side = 'bid') AS bid_volume_5,
        sum(amount) FILTER (side = 'ask') AS ask_volume_5
    FROM standing_levels
    WHERE level <= 5
    GROUP BY ALL
) USING (exchange, symbol, step)
