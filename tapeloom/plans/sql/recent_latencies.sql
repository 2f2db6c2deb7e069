-- What the latency report summarises: one latency, or a null, per recently received level row.
SELECT exchange, symbol, list(date_sub('millisecond', event_ts, receipt_ts)) AS latencies
FROM stored_rows
WHERE datatype = 'l2' AND receipt_ts > TIMESTAMP '2025-03-05 23:45:00'
GROUP BY ALL
