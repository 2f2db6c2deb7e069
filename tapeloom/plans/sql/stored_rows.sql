-- The rows of all stored tables, with their times as UTC wall-clock times.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_ts)) AS event_ts,
    make_timestamp(epoch_us(receipt_ts)) AS receipt_ts,
    make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
)
FROM (
    SELECT 'alder_l2_book' AS table_name, 'l2' AS datatype, * FROM alder_l2_book
    UNION ALL BY NAME SELECT 'birch_l2_book' AS table_name, 'l2' AS datatype, * FROM birch_l2_book
    UNION ALL BY NAME SELECT 'alder_trades' AS table_name, 'trades' AS datatype, * FROM alder_trades
    UNION ALL BY NAME SELECT 'birch_trades' AS table_name, 'trades' AS datatype, * FROM birch_trades
    UNION ALL BY NAME SELECT 'alder_factors' AS table_name, 'factors' AS datatype, * FROM alder_factors
    UNION ALL BY NAME SELECT 'birch_factors' AS table_name, 'factors' AS datatype, * FROM birch_factors
)
