-- Per batch of a sixth of the largest partition: the ids whose last image so far came in it.
-- uses: changes/keyed_images
WITH ranked AS (
    SELECT partition_no, msg_offset,
           row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) AS message_no
    FROM cdc_topic
), batched AS (
    SELECT *, (message_no - 1) // ((max(message_no) OVER () + 5) // 6) + 1 AS batch_no FROM ranked
)
SELECT batch_no, id, is_write AS is_live, live_row.name, live_row.email, live_row.created_at
FROM keyed_images JOIN batched USING (partition_no, msg_offset)
QUALIFY image_rank = max(image_rank) OVER (PARTITION BY id ORDER BY batch_no)
