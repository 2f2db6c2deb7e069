WITH waits AS (
    SELECT exchange, symbol, epoch_us(receipt_ts) - lag(epoch_us(receipt_ts)) OVER (
        PARTITION BY exchange, symbol ORDER BY receipt_ts
    ) AS us
    FROM stored_rows
    WHERE datatype = 'factors' AND receipt_ts IS NOT NULL
)
SELECT exchange, symbol, count(*) AS row_count, count(*) FILTER (us = 0) AS repeats,
    count(*) FILTER (us BETWEEN 1 AND 999999) AS too_soon,
    count(*) FILTER (us BETWEEN 1000000 AND 4999999) AS on_time,
    count(*) FILTER (us >= 5000000) AS pauses,
    avg(us / 1000) FILTER (us BETWEEN 1000000 AND 4999999) AS mean_interval_ms
FROM waits
GROUP BY ALL
