WITH marked AS (
    SELECT *, coalesce(receipt_ts >= lag(receipt_ts) OVER (
        PARTITION BY channel, exchange, symbol ORDER BY receipt_ts
    ) + INTERVAL 5 SECOND, true) AS opens
    FROM feed_messages
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY channel, exchange, symbol ORDER BY receipt_ts) AS number
    FROM marked
)
SELECT channel, exchange, symbol, min(receipt_ts) AS first_receipt_ts, max(receipt_ts) AS last_receipt_ts,
    count(*) AS messages
FROM numbered
GROUP BY channel, exchange, symbol, number
