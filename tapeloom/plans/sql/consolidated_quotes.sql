WITH quotes AS (
    SELECT *, if(exchange = 'alder', 'birch', 'alder') AS other
    FROM feed_messages
    WHERE bid > 0 AND ask > 0 AND exchange IN ('alder', 'birch')
), contests AS (
    SELECT q.*, r.bid AS rival_bid, r.ask AS rival_ask,
        q.receipt_ts < r.receipt_ts + INTERVAL 5 SECOND AS is_fresh
    FROM quotes q ASOF LEFT JOIN quotes r
        ON q.symbol = r.symbol AND q.other = r.exchange AND q.msg_no > r.msg_no
)
SELECT msg_no, symbol, receipt_ts,
    if(is_fresh AND rival_bid > bid, rival_bid, bid) AS best_bid,
    if(is_fresh AND rival_bid > bid, other, exchange) AS bid_exchange,
    if(is_fresh AND rival_ask < ask, rival_ask, ask) AS best_ask,
    if(is_fresh AND rival_ask < ask, other, exchange) AS ask_exchange
FROM contests
