SELECT channel, msg_no, given_exchange AS exchange, symbol, reason
FROM screened_messages
WHERE reason IS NOT NULL
