-- The messages of all topics.
SELECT 'activity_topic' AS topic, * FROM activity_topic
UNION ALL SELECT 'user_topic', * FROM user_topic
UNION ALL SELECT 'cdc_topic', * FROM cdc_topic
