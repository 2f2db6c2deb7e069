-- The latencies from which each instrument's baseline is clipped.
SELECT exchange, symbol, list(latency) AS latencies FROM row_latencies WHERE datatype = 'l2' GROUP BY ALL
