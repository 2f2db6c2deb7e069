-- The complete entries of all book messages.
SELECT msg_no, side, entry_no, entry.price AS price, entry.amount AS amount
FROM (
    SELECT msg_no, 'bid' AS side, generate_subscripts(bids, 1) AS entry_no, unnest(bids) AS entry
    FROM raw_book
    UNION ALL
    SELECT msg_no, 'ask', generate_subscripts(asks, 1), unnest(asks) FROM raw_book
)
WHERE entry.price IS NOT NULL AND entry.amount IS NOT NULL
