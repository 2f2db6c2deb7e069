WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT f.*, m.checksum, m.receipt_ts
    FROM book_factors f JOIN replayed_messages m USING (msg_no)
    WHERE f.exchange IN ('alder', 'birch')
), successors AS MATERIALIZED (
    SELECT a.msg_no, min(b.msg_no) AS next_no
    FROM candidates a JOIN candidates b USING (exchange, symbol)
    WHERE b.msg_no > a.msg_no AND b.receipt_ts >= a.receipt_ts + INTERVAL 1 SECOND
    GROUP BY ALL
), due AS (
    SELECT min(msg_no) AS msg_no FROM candidates GROUP BY exchange, symbol
    UNION ALL
    SELECT next_no FROM due JOIN successors USING (msg_no)
)
SELECT exchange, symbol, mid_price, spread, imbalance_5, best_bid, best_ask, checksum, event_ts, receipt_ts
FROM candidates JOIN due USING (msg_no)
