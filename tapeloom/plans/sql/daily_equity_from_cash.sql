WITH quotes AS (
    SELECT exchange, symbol, receipt_ts, imbalance_5, best_bid, best_ask
    FROM stored_rows
    WHERE receipt_ts IS NOT NULL AND imbalance_5 IS NOT NULL AND 0 < best_bid AND best_bid <= best_ask
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, receipt_ts ORDER BY imbalance_5 DESC, best_bid DESC, best_ask DESC
    ) = 1
), requests AS (
    SELECT *, CASE
        WHEN receipt_ts >= lag(receipt_ts) OVER arrival + INTERVAL 5 SECOND THEN NULL
        WHEN lag(imbalance_5) OVER arrival >= 0.3 THEN 1
        WHEN lag(imbalance_5) OVER arrival <= -0.3 THEN -1
    END AS requested
    FROM quotes
    WINDOW arrival AS (PARTITION BY exchange, symbol ORDER BY receipt_ts)
), positions AS (
    SELECT *, coalesce(last_value(requested IGNORE NULLS) OVER (
        PARTITION BY exchange, symbol ORDER BY receipt_ts
    ), 0) AS held
    FROM requests
), orders AS (
    SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY exchange, symbol ORDER BY receipt_ts) AS bought
    FROM positions
), equities AS (
    SELECT *, held * (best_bid + best_ask) / 2 - sum(bought * if(bought > 0, best_ask, best_bid)) OVER (
        PARTITION BY exchange, symbol ORDER BY receipt_ts
    ) AS equity
    FROM orders
), days AS (
    SELECT exchange, symbol, receipt_ts::DATE AS trade_date, count(*) FILTER (bought <> 0) AS fills,
        arg_max(held, receipt_ts) AS closing_position, arg_max(equity, receipt_ts) AS closing_equity,
        max(greatest(peak, 0) - equity) AS max_drawdown
    FROM (SELECT *, max(equity) OVER (PARTITION BY exchange, symbol ORDER BY receipt_ts) AS peak FROM equities)
    GROUP BY ALL
)
SELECT exchange, symbol, trade_date, fills, closing_position,
    closing_equity - lag(closing_equity, 1, 0) OVER (PARTITION BY exchange, symbol ORDER BY trade_date) AS pnl,
    max_drawdown
FROM days
