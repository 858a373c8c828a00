-- Every id ever seen, with its last written values and whether it is deleted.
-- uses: changes/keyed_images
SELECT id, written.*, is_deleted, first_seen_at, last_changed_at
FROM (
    SELECT id, arg_max(fields, image_rank) FILTER (is_write) AS written,
           NOT arg_max(is_write, image_rank) AS is_deleted,
           min(arrived_at) AS first_seen_at, max(arrived_at) AS last_changed_at
    FROM keyed_images
    GROUP BY id
)
