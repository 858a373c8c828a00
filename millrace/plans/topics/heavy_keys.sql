-- The keys that carry at least 1% of their topic, counted exactly.
-- uses: topics/messages
SELECT topic, lower(hex(msg_key)) AS key_hex,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages,
       count(*) AS approx_messages
FROM messages
GROUP BY topic, msg_key
QUALIFY msg_key IS NOT NULL AND approx_messages * 100 >= topic_messages
