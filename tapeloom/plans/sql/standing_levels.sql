-- Every level of the book after every replayed message.
WITH writes AS (
    SELECT exchange, symbol, era, step, last_step_of_era, side, price, arg_max(amount, entry_no) AS amount
    FROM replayed_messages JOIN book_entries USING (msg_no)
    GROUP BY ALL
), spans AS (
    SELECT *, lead(step, 1, last_step_of_era + 1) OVER (
        PARTITION BY exchange, symbol, era, side, price ORDER BY step
    ) AS end_step
    FROM writes
), standing AS (
    SELECT exchange, symbol, unnest(range(step, end_step)) AS step, side, price, amount
    FROM spans
    WHERE amount > 0
)
SELECT *, row_number() OVER (
    PARTITION BY exchange, symbol, step, side ORDER BY if(side = 'bid', -price, price)
)::INT AS level
FROM standing
