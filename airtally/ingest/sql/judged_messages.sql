-- uses: json_texts
SELECT DISTINCT messages.*,
       CASE WHEN topic IS NULL OR NOT starts_with(topic || '/', 'iot/devices/') THEN 'not_subscribed'
            WHEN len(string_split(topic, '/')) < 4 THEN 'bad_topic'
            WHEN text IS NULL THEN 'bad_json'
            WHEN received_at IS NULL THEN 'no_time' END AS reason
FROM messages LEFT JOIN json_texts ON text = payload
