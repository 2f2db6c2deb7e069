WITH moments AS (
    SELECT DISTINCT datatype, exchange, symbol, event_ts FROM stored_rows WHERE event_ts IS NOT NULL
), silences AS (
    SELECT exchange, symbol, event_ts AS silent_from,
        lead(event_ts) OVER (PARTITION BY exchange, symbol ORDER BY event_ts) AS silent_until
    FROM moments
    WHERE datatype = 'trades'
)
SELECT exchange, symbol, silent_from, silent_until, count(*) AS stale_updates,
    max(date_sub('millisecond', silent_from, event_ts)) AS max_lag_ms
FROM silences JOIN moments USING (exchange, symbol)
WHERE datatype = 'l2' AND event_ts >= silent_from + INTERVAL 5 SECOND
    AND (silent_until IS NULL OR event_ts < silent_until)
GROUP BY ALL
