WITH books AS (
    SELECT exchange, symbol, receipt_timestamp, best_bid, best_ask,
        best_bid + best_ask IS NOT NULL AS two_sided
    FROM book_tops
    QUALIFY msg_no = max(msg_no) OVER (PARTITION BY exchange, symbol, receipt_timestamp)
)
SELECT exchange, symbol, count(*) AS quotes, count(*) FILTER (two_sided) AS compared,
    count(*) FILTER (two_sided AND bid = best_bid) AS bid_equal,
    count(*) FILTER (two_sided AND ask = best_ask) AS ask_equal,
    max(greatest(abs(bid - best_bid), abs(ask - best_ask))) FILTER (two_sided) AS max_difference
FROM (SELECT * FROM feed_messages WHERE bid > 0 AND ask > 0)
ASOF LEFT JOIN books USING (exchange, symbol, receipt_timestamp)
GROUP BY ALL
