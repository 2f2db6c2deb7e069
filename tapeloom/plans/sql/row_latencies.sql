-- The stored rows that have both times, with their latency in whole milliseconds.
SELECT *, date_sub('millisecond', event_ts, receipt_ts) AS latency
FROM stored_rows
WHERE event_ts IS NOT NULL AND receipt_ts IS NOT NULL
