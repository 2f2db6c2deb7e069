WITH versions AS (
    SELECT table_name, symbol, event_ts, is_snapshot, price, amount, 0 AS version
    FROM stored_rows
    WHERE datatype = 'l2'
    UNION ALL
    SELECT exchange || '_l2_book', symbol, event_ts, is_snapshot, price, amount, 1 FROM l2_ingest
), remaining AS (
    SELECT * FROM versions QUALIFY version = max(version) OVER (PARTITION BY table_name, event_ts::DATE)
)
SELECT table_name, symbol, event_ts::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (is_snapshot) AS snapshot_rows,
    count(*) FILTER (amount <= 0) AS removal_rows,
    coalesce(sum(price * amount) FILTER (price > 0 AND amount > 0), 0) AS notional
FROM remaining
GROUP BY ALL
