SELECT DISTINCT message_id, topic, key, value, make_timestamp(epoch_us(publish_ts)) AS publish_ts
FROM bus_messages
