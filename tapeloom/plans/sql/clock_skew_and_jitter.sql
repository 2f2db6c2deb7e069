WITH minutes AS (
    SELECT exchange, date_trunc('minute', receipt_ts) AS minute_start, count(*) AS messages,
        count(*) FILTER (latency < 0) AS negative_messages, list(latency ORDER BY latency) AS ascending
    FROM (
        SELECT DISTINCT exchange, symbol, seq_id, event_ts, receipt_ts, latency
        FROM row_latencies
        WHERE datatype = 'l2'
    )
    GROUP BY ALL
), offsets AS (
    SELECT * EXCLUDE (ascending), ascending[(messages + 1) // 2] AS offset_ms,
        ascending[(99 * messages + 99) // 100] - offset_ms AS jitter_ms
    FROM minutes
)
SELECT *, offset_ms - lag(offset_ms) OVER (PARTITION BY exchange ORDER BY minute_start) AS offset_change_ms
FROM offsets
