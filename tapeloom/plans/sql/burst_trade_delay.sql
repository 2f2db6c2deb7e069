WITH loads AS (
    SELECT exchange, date_trunc('second', receipt_ts) AS start, pow(2, floor(log2(count(*)))) AS band
    FROM stored_rows
    WHERE datatype = 'l2'
    GROUP BY ALL
)
SELECT t.exchange, coalesce(band, 0)::BIGINT AS load_band, count(*) AS trades,
    list(latency ORDER BY latency)[(count(*) + 1) // 2] AS median_latency_ms,
    list(latency ORDER BY latency)[(99 * count(*) + 99) // 100] AS p99_latency_ms
FROM row_latencies t
LEFT JOIN loads ON loads.exchange = t.exchange AND start = date_trunc('second', receipt_ts)
WHERE datatype = 'trades'
GROUP BY ALL
