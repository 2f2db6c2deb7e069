-- The latencies whose percentiles are estimated.
SELECT exchange, period, list(latency) AS latencies
FROM (SELECT *, unnest([receipt_ts::DATE::VARCHAR, 'all']) AS period FROM row_latencies WHERE datatype = 'l2')
GROUP BY ALL
