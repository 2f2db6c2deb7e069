SELECT table_name, event_ts::DATE AS event_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS copies FROM stored_rows GROUP BY ALL)
GROUP BY ALL
