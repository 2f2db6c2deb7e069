WITH matched AS (
    SELECT t.*, CASE WHEN t.event_ts < b.event_ts + INTERVAL 5 SECOND THEN b END AS book
    FROM (SELECT exchange, symbol, event_ts, side, price, amount FROM stored_rows WHERE datatype = 'trades') t
    ASOF LEFT JOIN book_states b
        ON t.exchange = b.exchange AND t.symbol = b.symbol AND t.event_ts >= b.event_ts
)
SELECT * EXCLUDE (book), book.event_ts AS factor_ts, book.mid_price AS mid_price,
    book.spread AS spread, book.imbalance_5 AS imbalance_5
FROM matched
