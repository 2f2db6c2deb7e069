WITH documents AS MATERIALIZED (
    SELECT DISTINCT * FROM routed_documents
), names AS (
    SELECT topic, publish_ts, column_names, json_keys(value) AS field_names,
        unnest(list_distinct(column_names || json_keys(value))) AS field_name
    FROM documents
)
SELECT topic, field_name, if(list_contains(column_names, field_name), 'absent', 'unknown') AS finding,
    count(*) AS messages, min(publish_ts) AS first_seen, max(publish_ts) AS last_seen
FROM (SELECT * REPLACE (make_timestamp(epoch_us(publish_ts)) AS publish_ts) FROM names)
WHERE list_contains(column_names, field_name) <> list_contains(field_names, field_name)
GROUP BY ALL
