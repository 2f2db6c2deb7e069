WITH sided AS (
    SELECT *, if(side = 'buy', 1, -1) AS d, event_ts + INTERVAL 5 SECOND AS later_ts
    FROM usable_trades
    WHERE side IN ('buy', 'sell')
)
SELECT t.exchange, t.symbol, count(*) AS trades,
    sum(amount * 20000 * d * (price - a.mid) / a.mid) / sum(amount) AS effective_spread_bps,
    sum(amount * 20000 * d * (b.mid - a.mid) / a.mid) / sum(amount) AS impact_bps
FROM sided t
ASOF JOIN positive_mids a ON t.exchange = a.exchange AND t.symbol = a.symbol AND t.event_ts >= a.event_ts
ASOF JOIN positive_mids b ON t.exchange = b.exchange AND t.symbol = b.symbol AND later_ts >= b.event_ts
WHERE t.event_ts < a.event_ts + INTERVAL 5 SECOND AND later_ts < b.event_ts + INTERVAL 5 SECOND
GROUP BY ALL
