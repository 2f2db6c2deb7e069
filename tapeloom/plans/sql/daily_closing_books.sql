WITH closes AS (
    SELECT exchange, symbol, receipt_ts::DATE AS close_date, max(msg_no) AS msg_no, max(step) AS step
    FROM replayed_messages
    GROUP BY ALL
)
SELECT exchange, symbol, close_date, side, level, msg_no, price, amount
FROM closes JOIN standing_levels USING (exchange, symbol, step)
