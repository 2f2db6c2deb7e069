WITH streams AS (
    SELECT *, unnest(['l2', 'trades', 'factors']) AS datatype
    FROM (SELECT DISTINCT exchange, symbol FROM stored_rows)
)
SELECT exchange, symbol, datatype, count(table_name) AS row_count, max(event_ts) AS max_event_ts,
    date_sub('millisecond', max(event_ts), TIMESTAMP '2025-03-06 00:45:00') AS age_ms
FROM streams LEFT JOIN stored_rows USING (exchange, symbol, datatype)
GROUP BY ALL
