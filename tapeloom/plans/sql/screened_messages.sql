-- All raw messages with the reason against them, if any, and tickers with their last price.
WITH fields AS (
    SELECT *,
        CASE WHEN coalesce(last, 0) = 0 AND json_valid(raw) THEN json_extract_string(raw, '$.last') END
            AS raw_last,
        bool_or(is_snapshot) OVER (PARTITION BY channel, exchange, symbol ORDER BY msg_no) AS has_book
    FROM feed_messages
)
SELECT *,
    coalesce(nullif(last, 0), try_cast(raw_last AS DOUBLE)) AS last_price,
    CASE
        WHEN exchange NOT IN ('alder', 'birch') THEN 'unknown_exchange'
        WHEN NOT has_book THEN 'no_snapshot'
        WHEN "timestamp" IS NULL AND is_snapshot IS NOT TRUE THEN 'missing_timestamp'
        WHEN channel = 'trades' AND (price IS NULL OR amount IS NULL) THEN 'missing_value'
        WHEN NOT regexp_full_match(raw_last, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_last'
    END AS reason
FROM fields
