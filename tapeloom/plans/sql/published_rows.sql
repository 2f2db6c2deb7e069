-- Each distinct row that loads from the bus, with how often it was delivered and is stored.
SELECT * EXCLUDE (on_bus), count(on_bus) AS deliveries, count(*) - count(on_bus) AS copies
FROM (
    SELECT *, true AS on_bus FROM topic_table_load
    UNION ALL BY NAME
    SELECT * EXCLUDE (datatype) FROM stored_rows
)
GROUP BY ALL
HAVING deliveries > 0
