WITH layouts (suffix, own_columns) AS (VALUES
    ('_trades', 'side,amount,price,id,type'),
    ('_l2_book', 'side,price,amount,checksum,seq_id,is_snapshot,type'),
    ('_ticker', 'bid,ask,last'),
    ('_factors', 'mid_price,spread,imbalance_5,best_bid,best_ask,checksum')
), created AS (
    SELECT unnest(['alder', 'birch']) || suffix AS table_name,
        'exchange,symbol,' || own_columns || ',event_ts,receipt_ts,ingest_ts' AS column_names
    FROM layouts
)
SELECT table_name, column_names, count(datatype) AS row_count,
    count(datatype) - count(event_ts) AS undated_rows, count(DISTINCT event_ts::DATE) AS day_count,
    min(event_ts)::DATE AS first_day, max(event_ts)::DATE AS last_day
FROM created LEFT JOIN stored_rows USING (table_name)
GROUP BY ALL
