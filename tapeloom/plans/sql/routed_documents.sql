-- The deliveries that are a JSON object on a valid topic, with their table and its columns.
SELECT *,
    replace(replace(topic[8:], '.', '_'), 'l2', 'l2_book') AS table_name,
    ['exchange', 'symbol', 'event_ts', 'receipt_ts', 'ingest_ts'] || CASE split_part(topic, '.', 3)
        WHEN 'trades' THEN ['side', 'amount', 'price', 'id', 'type']
        WHEN 'l2' THEN ['side', 'price', 'amount', 'checksum', 'seq_id', 'is_snapshot', 'type']
        WHEN 'ticker' THEN ['bid', 'ask', 'last']
        ELSE ['mid_price', 'spread', 'imbalance_5', 'best_bid', 'best_ask', 'checksum']
    END AS column_names
FROM bus_messages
WHERE regexp_full_match(topic, 'crypto\.(alder|birch)\.(trades|l2|ticker|factors)')
    AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END
