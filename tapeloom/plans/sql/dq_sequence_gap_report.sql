WITH steps AS (
    SELECT exchange, symbol, event_ts,
        seq_id - lag(seq_id) OVER in_time AS step, lag(event_ts) OVER in_time AS earlier_ts
    FROM stored_rows
    WHERE datatype = 'l2' AND event_ts > TIMESTAMP '2025-03-05 23:45:00'
    WINDOW in_time AS (PARTITION BY exchange, symbol ORDER BY event_ts, seq_id NULLS FIRST)
)
SELECT exchange, symbol, count(*) AS gap_events, min(step) AS min_gap_size, max(step) AS max_gap_size
FROM steps
WHERE step > 1 AND event_ts < earlier_ts + INTERVAL 5 SECOND
GROUP BY ALL
