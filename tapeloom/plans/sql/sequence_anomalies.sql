WITH steps AS (
    SELECT *, sequence_number - lag(sequence_number) OVER (
        PARTITION BY exchange, symbol, sequence_number IS NULL ORDER BY msg_no
    ) AS step
    FROM feed_messages
    WHERE channel = 'book'
)
SELECT exchange, symbol, count(*) AS messages, count(*) - count(sequence_number) AS unnumbered,
    count(*) FILTER (step = 1) AS in_order, count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (step = 0) AS repeats, count(*) FILTER (step < 0 AND is_snapshot) AS restarts,
    count(*) FILTER (step < 0 AND NOT is_snapshot) AS backward,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS skipped_numbers
FROM steps
GROUP BY ALL
