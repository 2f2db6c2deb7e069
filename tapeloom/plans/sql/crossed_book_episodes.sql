WITH episodes AS (
    SELECT exchange, symbol, min(msg_no) AS first_msg_no, max(msg_no) AS last_msg_no,
        count(*) AS messages, max(best_bid - best_ask) AS max_overlap, max(step) + 1 AS step
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY exchange, symbol ORDER BY step) AS run
        FROM book_tops
        WHERE best_bid >= best_ask
    )
    GROUP BY exchange, symbol, run
)
SELECT exchange, symbol, first_msg_no, last_msg_no, messages, max_overlap,
    CASE WHEN is_snapshot THEN 'snapshot' WHEN NOT is_snapshot THEN 'delta' END AS ended_by
FROM episodes LEFT JOIN replayed_messages USING (exchange, symbol, step)
