-- The complete entries of replayed deltas, and whether each passes the depth filter.
SELECT msg_no, side, price, e.amount, e.amount <= 0 OR top.level IS NOT NULL AS passes
FROM replayed_messages
JOIN book_entries e USING (msg_no)
LEFT JOIN (SELECT * FROM standing_levels WHERE level <= 30) top USING (exchange, symbol, step, side, price)
WHERE NOT is_snapshot
