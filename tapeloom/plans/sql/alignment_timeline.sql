WITH arrivals AS (
    SELECT datatype, exchange, symbol, event_ts, date_trunc('minute', receipt_ts) AS minute_start
    FROM row_latencies
    WHERE datatype <> 'factors'
), reached AS (
    SELECT DISTINCT exchange, symbol, minute_start,
        max(event_ts) FILTER (datatype = 'l2') OVER so_far AS max_l2_ts,
        max(event_ts) FILTER (datatype = 'trades') OVER so_far AS max_trade_ts
    FROM arrivals
    WINDOW so_far AS (PARTITION BY exchange, symbol ORDER BY minute_start)
)
SELECT *, date_sub('millisecond', max_trade_ts, max_l2_ts) AS lag_ms FROM reached
