WITH arrivals AS (
    SELECT DISTINCT exchange, symbol, receipt_ts
    FROM stored_rows
    WHERE datatype <> 'factors' AND receipt_ts IS NOT NULL
), silences AS (
    SELECT exchange, receipt_ts AS silent_from,
        lead(receipt_ts) OVER (PARTITION BY exchange ORDER BY receipt_ts) AS silent_until
    FROM arrivals
    QUALIFY silent_until >= silent_from + INTERVAL 5 SECOND
)
SELECT exchange, silent_from, silent_until,
    date_sub('millisecond', silent_from, silent_until) AS duration_ms,
    count(DISTINCT symbol) AS symbols_before
FROM silences JOIN arrivals USING (exchange)
WHERE receipt_ts <= silent_from AND receipt_ts > silent_from - INTERVAL 5 SECOND
GROUP BY ALL
