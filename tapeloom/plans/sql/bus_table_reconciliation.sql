SELECT table_name, symbol, sum(deliveries)::BIGINT AS deliveries, count(*) AS published,
    count(*) FILTER (copies = 0) AS missing,
    count(*) FILTER (copies = 1) AS stored_once,
    count(*) FILTER (copies > 1) AS stored_repeatedly
FROM published_rows
WHERE table_name NOT LIKE '%ticker'
GROUP BY ALL
