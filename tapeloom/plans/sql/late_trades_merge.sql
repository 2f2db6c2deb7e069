SELECT table_name, event_ts::DATE AS event_date,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted,
    count(*) AS rows_after
FROM (
    SELECT table_name, event_ts, false AS is_new FROM stored_rows
    UNION ALL
    SELECT table_name, event_ts, true FROM published_rows WHERE copies = 0
)
WHERE table_name LIKE '%trades'
GROUP BY ALL
