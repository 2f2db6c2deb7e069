SELECT symbol, tape_no, exchange, event_ts, price, amount,
    sum(amount) OVER (PARTITION BY symbol ORDER BY tape_no) AS running_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_ts, exchange, price, amount) AS tape_no
    FROM usable_trades
)
