SELECT table_name, if(event_ts < DATE '2025-03-05', 'archive', 'live') AS tier, event_ts::DATE AS event_date, symbol,
    count(*) AS row_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM stored_rows
GROUP BY ALL
