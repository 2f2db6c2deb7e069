WITH aggressive AS (
    SELECT exchange, symbol, event_ts, side, count(*) AS fills,
        sum(amount::VARCHAR::DECIMAL(38, 8)) AS exact_volume,
        min(price) AS low_price, max(price) AS high_price
    FROM usable_trades
    WHERE side IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT exchange, symbol, event_ts::DATE AS event_date,
    row_number() OVER (
        PARTITION BY exchange, symbol, event_ts::DATE ORDER BY exact_volume DESC, event_ts, side
    )::INT AS place,
    event_ts, side, fills, exact_volume::VARCHAR::DOUBLE AS volume, low_price, high_price
FROM aggressive
QUALIFY place <= 10
