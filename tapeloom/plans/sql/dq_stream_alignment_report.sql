SELECT exchange, symbol,
    max(event_ts) FILTER (datatype = 'l2') AS max_l2_ts,
    max(event_ts) FILTER (datatype = 'trades') AS max_trade_ts,
    date_sub('millisecond', max_trade_ts, max_l2_ts) AS lag_ms
FROM stored_rows
GROUP BY exchange, symbol
HAVING bool_or(datatype = 'l2') AND bool_or(datatype = 'trades')
