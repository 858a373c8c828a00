-- The size, offset gaps and skew of each partition.
-- uses: topics/messages
SELECT topic, partition_no, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS largest_gap,
       coalesce(max(octet_length(msg_value)), 0) AS largest_value_bytes,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER by_offset - 1 AS gap
    FROM messages
    WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
GROUP BY topic, partition_no
