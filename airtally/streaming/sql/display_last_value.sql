SELECT topic, message_id, payload,
       if(topic = 'sensor/co2', 'CO2: ' || payload || ' ppm', NULL) AS display_text
FROM messages
WHERE topic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY message_id DESC) = 1
