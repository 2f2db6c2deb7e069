WITH placed AS (
    SELECT exchange, symbol, date_sub('millisecond', event_ts, receipt_ts) AS latency,
        time_bucket(INTERVAL 10 MINUTE, receipt_ts) - to_minutes(10 * unnest(range(6))) AS window_start
    FROM feed_messages
    WHERE channel = 'book' AND "timestamp" > 0
)
SELECT exchange, symbol, window_start, count(*) AS messages,
    count(*) FILTER (latency < 0) AS negative_messages,
    avg(latency) AS avg_latency_ms, max(latency) AS max_latency_ms
FROM placed
GROUP BY ALL
