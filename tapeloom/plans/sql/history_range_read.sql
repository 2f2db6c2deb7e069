SELECT table_name, exchange, symbol, side, price, amount, id, type, checksum, seq_id, is_snapshot,
    mid_price, spread, imbalance_5, best_bid, best_ask, event_ts, receipt_ts, ingest_ts
FROM stored_rows
WHERE event_ts > TIMESTAMP '2025-03-05 23:45:00' AND event_ts <= TIMESTAMP '2025-03-06 00:45:00'
