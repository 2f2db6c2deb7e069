WITH seconds AS (
    SELECT topic, date_trunc('second', make_timestamp(epoch_us(publish_ts))) AS start,
        count(*) AS n, sum(copies - 1) AS repeats, sum(coalesce(strlen(value), 0)) AS size
    FROM (SELECT *, count(*) AS copies FROM bus_messages GROUP BY ALL)
    GROUP BY ALL
)
SELECT topic, sum(n)::BIGINT AS messages, sum(repeats)::BIGINT AS redeliveries,
    sum(size)::BIGINT AS total_bytes, count(*) AS active_seconds, max(n) AS peak_messages,
    first(start ORDER BY n DESC, start) AS peak_second, max(size)::BIGINT AS peak_bytes
FROM seconds
GROUP BY ALL
