WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS delivery FROM routed_documents
), fields AS (
    SELECT delivery, table_name, name,
        json_type(value, '$.' || name) AS kind, json_extract_string(value, '$.' || name) AS text
    FROM (SELECT *, unnest(column_names) AS name FROM numbered)
), documents AS (
    SELECT table_name, map(list(name), list(text)) AS f
    FROM fields
    GROUP BY delivery, table_name
    HAVING bool_and(CASE
        WHEN text IS NULL THEN true
        WHEN name IN ('exchange', 'symbol', 'side', 'id', 'type', 'checksum') THEN kind = 'VARCHAR'
        WHEN name = 'seq_id' THEN kind IN ('BIGINT', 'UBIGINT')
        WHEN name = 'is_snapshot' THEN kind = 'BOOLEAN'
        WHEN name LIKE '%ts' THEN
            regexp_matches(text, 'T.*(Z|[+-]\d\d:\d\d)$') AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    END)
)
SELECT table_name, f['exchange'] AS exchange, f['symbol'] AS symbol, f['side'] AS side,
    f['price']::DOUBLE AS price, f['amount']::DOUBLE AS amount, f['id'] AS id, f['type'] AS type,
    f['checksum'] AS checksum, f['seq_id']::BIGINT AS seq_id, f['is_snapshot']::BOOLEAN AS is_snapshot,
    f['bid']::DOUBLE AS bid, f['ask']::DOUBLE AS ask, f['last']::DOUBLE AS last,
    f['mid_price']::DOUBLE AS mid_price, f['spread']::DOUBLE AS spread,
    f['imbalance_5']::DOUBLE AS imbalance_5,
    f['best_bid']::DOUBLE AS best_bid, f['best_ask']::DOUBLE AS best_ask,
    make_timestamp(epoch_us(f['event_ts']::TIMESTAMPTZ)) AS event_ts,
    make_timestamp(epoch_us(f['receipt_ts']::TIMESTAMPTZ)) AS receipt_ts,
    make_timestamp(epoch_us(f['ingest_ts']::TIMESTAMPTZ)) AS ingest_ts
FROM documents
