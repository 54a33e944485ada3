-- uses: judged_messages
SELECT message_id, topic, payload, reason FROM judged_messages WHERE reason IS NOT NULL
