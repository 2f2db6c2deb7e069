WITH checks AS (
    SELECT msg_no, exchange, symbol, step,
        step - 1 - lag(step) OVER (PARTITION BY exchange, symbol ORDER BY step) AS deltas
    FROM replayed_messages
    WHERE is_snapshot
    QUALIFY deltas IS NOT NULL
), compared AS (
    SELECT msg_no, side, price,
        max(amount) FILTER (l.step < c.step) AS kept, max(amount) FILTER (l.step = c.step) AS sent
    FROM checks c JOIN standing_levels l USING (exchange, symbol)
    WHERE level <= 30 AND l.step IN (c.step - 1, c.step)
    GROUP BY ALL
)
SELECT msg_no, exchange, symbol, deltas,
    count(*) FILTER (kept = sent) AS matching, count(*) FILTER (kept <> sent) AS changed,
    count(sent) FILTER (kept IS NULL) AS missing, count(kept) FILTER (sent IS NULL) AS stale
FROM checks LEFT JOIN compared USING (msg_no)
GROUP BY ALL
