SELECT msg_no, exchange, symbol,
    coalesce(list({'price': price, 'amount': amount} ORDER BY level) FILTER (side = 'bid'), []) AS bids,
    coalesce(list({'price': price, 'amount': amount} ORDER BY level) FILTER (side = 'ask'), []) AS asks
FROM replayed_messages
LEFT JOIN (SELECT * FROM standing_levels WHERE level <= 30) USING (exchange, symbol, step)
GROUP BY ALL
