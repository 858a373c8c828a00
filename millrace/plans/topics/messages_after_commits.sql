-- The change messages that the warehouse replica's group has not read.
-- uses: topics/group_positions
SELECT m.partition_no, msg_offset, arrived_at, octet_length(msg_value) AS value_bytes
FROM cdc_topic m
LEFT JOIN group_positions p
    ON p.partition_no = m.partition_no AND group_name = 'replica-warehouse' AND topic = 'cdc_topic'
WHERE next_offset IS NULL OR msg_offset >= next_offset
