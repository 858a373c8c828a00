-- The activity messages beyond the offsets that their partitions had reached at midnight.
SELECT partition_no, msg_offset, arrived_at,
       octet_length(msg_key) AS key_bytes, octet_length(msg_value) AS value_bytes
FROM activity_topic
WINDOW own AS (PARTITION BY partition_no)
QUALIFY coalesce(msg_offset > max(msg_offset) FILTER (arrived_at < '2024-03-01') OVER own, true)
