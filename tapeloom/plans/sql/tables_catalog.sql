SELECT table_name, event_ts::DATE AS event_date,
    count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after, max(ingest_ts) AS max_ingest_ts
FROM (
    SELECT table_name, event_ts, ingest_ts, true AS was_stored FROM stored_rows
    UNION ALL
    SELECT table_name, event_ts, ingest_ts, false FROM topic_table_load
)
GROUP BY ALL
