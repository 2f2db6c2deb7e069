-- The trades whose side is predicted, with the quote rule as the baseline.
SELECT exchange, symbol, t.event_ts, price, amount,
    if(side IN ('buy', 'sell'), side, NULL) AS known_side,
    if(price < mid, 'sell', 'buy') AS by_quote
FROM usable_trades t ASOF LEFT JOIN (
    SELECT exchange, symbol, event_ts, max(mid_price) AS mid
    FROM stored_rows
    WHERE mid_price IS NOT NULL
    GROUP BY ALL
) USING (exchange, symbol, event_ts)
WHERE known_side IS NULL OR t.event_ts >= TIMESTAMP '2025-03-06'
