-- The unread messages of each consumer group per partition.
-- uses: topics/messages
-- uses: topics/group_positions
SELECT group_name, topic, partition_no, next_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_messages,
       min(arrived_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_at
FROM (SELECT DISTINCT group_name, topic FROM group_offsets)
JOIN messages USING (topic)
LEFT JOIN group_positions USING (group_name, topic, partition_no)
GROUP BY ALL
