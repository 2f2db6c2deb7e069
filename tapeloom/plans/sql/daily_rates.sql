-- The rates through which assets are valued.
SELECT event_ts::DATE AS event_date, symbol, sum(price * amount) / sum(amount) AS rate
FROM usable_trades
GROUP BY ALL
