-- The written values with more bytes than their warehouse column allows.
-- uses: changes/keyed_images
FROM (
    SELECT partition_no, msg_offset, unnest(['name', 'email', 'created_at']) AS field_name, id,
           unnest([strlen(name), strlen(email), strlen(created_at)]) AS actual_bytes,
           unnest([256, 256, 64])::BIGINT AS limit_bytes
    FROM keyed_images
    WHERE is_write
)
WHERE actual_bytes > limit_bytes
