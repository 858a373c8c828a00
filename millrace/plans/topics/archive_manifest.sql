-- The extent and volume of each partition's messages per hour.
-- uses: topics/messages
SELECT topic, partition_no, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM messages
GROUP BY ALL
