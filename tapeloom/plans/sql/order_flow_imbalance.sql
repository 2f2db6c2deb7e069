SELECT b.exchange, b.symbol, date_trunc('minute', b.receipt_ts) AS minute_start, count(*) AS deltas,
    sum((b.best_bid >= a.best_bid)::INT * b.bid_amount + (b.best_ask >= a.best_ask)::INT * a.ask_amount)
        AS buy_pressure,
    sum((b.best_bid <= a.best_bid)::INT * a.bid_amount + (b.best_ask <= a.best_ask)::INT * b.ask_amount)
        AS sell_pressure
FROM book_tops a
JOIN book_tops b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.step + 1 = b.step
WHERE NOT b.is_snapshot AND a.best_bid + a.best_ask + b.best_bid + b.best_ask IS NOT NULL
GROUP BY ALL
