SELECT exchange || suffix AS table_name, event_ts::DATE AS event_date, symbol,
    count(*) AS row_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM (
    SELECT '_trades' AS suffix, exchange, symbol, event_ts FROM trades_ingest
    UNION ALL SELECT '_ticker', exchange, symbol, event_ts FROM ticker_ingest
    UNION ALL SELECT '_l2_book', exchange, symbol, event_ts FROM l2_ingest
    UNION ALL SELECT '_factors', exchange, symbol, event_ts FROM factors_ingest
)
GROUP BY ALL
