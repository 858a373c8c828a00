-- The latest commit of each consumer group in each partition.
SELECT group_name, topic, partition_no, next_offset
FROM group_offsets
QUALIFY row_number() OVER (
    PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
) = 1
