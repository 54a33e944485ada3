-- uses: judged_messages
SELECT message_id AS measurement_id, string_split(topic, '/')[4] AS device_id,
       string_split(topic, '/')[3] AS type, payload AS value, received_at AS datetime
FROM judged_messages
WHERE reason IS NULL
