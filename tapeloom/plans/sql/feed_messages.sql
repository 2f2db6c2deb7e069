-- All raw messages, with the exchange in lower case and the epoch seconds as timestamps.
SELECT * REPLACE (lower(exchange) AS exchange),
    exchange AS given_exchange,
    make_timestamp(floor("timestamp")::BIGINT * 1000000
        + round_even(("timestamp" - floor("timestamp")) * 1e6, 0)::BIGINT) AS event_ts,
    make_timestamp(floor(receipt_timestamp)::BIGINT * 1000000
        + round_even((receipt_timestamp - floor(receipt_timestamp)) * 1e6, 0)::BIGINT) AS receipt_ts
FROM (
    SELECT 'book' AS channel, * FROM raw_book
    UNION ALL BY NAME SELECT 'trades' AS channel, * FROM raw_trades
    UNION ALL BY NAME SELECT 'ticker' AS channel, * FROM raw_ticker
)
