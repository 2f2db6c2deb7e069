SELECT msg_no, exchange, symbol, best_bid, best_ask,
    (best_bid + best_ask) / 2 AS mid_price,
    best_ask - best_bid AS spread,
    bid_volume_5, ask_volume_5,
    (bid_volume_5 - ask_volume_5) / (bid_volume_5 + ask_volume_5) AS imbalance_5,
    book_ts AS event_ts
FROM book_tops
WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
