SELECT exchange, symbol, count(DISTINCT msg_no) AS deltas, count(price) AS entries,
    count(*) FILTER (amount <= 0) AS removals, count(*) FILTER (NOT passes) AS dropped,
    count(DISTINCT msg_no) - count(DISTINCT msg_no) FILTER (passes) AS silent_deltas,
    dropped / nullif(entries, 0) AS dropped_share
FROM replayed_messages LEFT JOIN delta_entries USING (msg_no)
WHERE NOT is_snapshot
GROUP BY exchange, symbol
