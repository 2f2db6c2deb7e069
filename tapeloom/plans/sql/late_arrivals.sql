WITH delays AS (
    SELECT channel, exchange, date_sub('millisecond', event_ts, max(event_ts) OVER (
        PARTITION BY channel, exchange, symbol ORDER BY msg_no
    )) AS late
    FROM feed_messages
    WHERE "timestamp" > 0
)
SELECT channel, exchange, count(*) AS messages, count(*) FILTER (late >= 1) AS late_1ms,
    count(*) FILTER (late >= 1000) AS late_1s, count(*) FILTER (late >= 60000) AS late_1m,
    max(late) AS max_lateness_ms
FROM delays
GROUP BY ALL
