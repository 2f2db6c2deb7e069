WITH jumps AS (
    SELECT exchange, symbol, lag(msg_no) OVER arrival AS low_no, msg_no AS high_no,
        lag(seq_id) OVER arrival AS low, seq_id AS high
    FROM (SELECT DISTINCT exchange, symbol, msg_no, seq_id FROM ingested_levels WHERE seq_id IS NOT NULL)
    WINDOW arrival AS (PARTITION BY exchange, symbol ORDER BY msg_no)
    QUALIFY high - low > 1
), explained AS (
    SELECT j.exchange, j.symbol, high_no, high - low - 1 AS skipped,
        count(DISTINCT sequence_number) AS filtered
    FROM jumps j
    LEFT JOIN raw_book m ON lower(m.exchange) = j.exchange AND m.symbol = j.symbol
        AND msg_no > low_no AND msg_no < high_no AND sequence_number > low AND sequence_number < high
    GROUP BY ALL
)
SELECT exchange, symbol, count(*) AS gaps, count(*) FILTER (filtered = skipped) AS filter_only_gaps,
    sum(filtered)::BIGINT AS filtered_numbers, sum(skipped - filtered)::BIGINT AS lost_numbers
FROM explained
GROUP BY ALL
