SELECT exchange, datatype, date_trunc('minute', receipt_ts) AS minute_start, count(*) AS row_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM (SELECT *, date_sub('millisecond', receipt_ts, ingest_ts) AS delay FROM stored_rows)
WHERE delay IS NOT NULL
GROUP BY ALL
