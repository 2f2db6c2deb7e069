-- The book messages from each instrument's first snapshot on. An era is a snapshot and its deltas.
SELECT *, max(step) OVER (PARTITION BY exchange, symbol, era) AS last_step_of_era
FROM (
    SELECT msg_no, exchange, symbol, "timestamp", receipt_timestamp, event_ts, receipt_ts,
        sequence_number, checksum, is_snapshot,
        CASE WHEN "timestamp" <> 0 THEN event_ts ELSE receipt_ts END AS book_ts,
        row_number() OVER arrival AS step,
        sum(is_snapshot::INT) OVER arrival AS era
    FROM feed_messages
    WHERE channel = 'book'
    WINDOW arrival AS (PARTITION BY exchange, symbol ORDER BY msg_no)
)
WHERE era > 0
