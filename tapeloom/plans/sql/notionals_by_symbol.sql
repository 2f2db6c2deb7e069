-- The trade sizes whose quantiles are estimated.
SELECT symbol, list(price * amount) AS notionals FROM usable_trades GROUP BY ALL
