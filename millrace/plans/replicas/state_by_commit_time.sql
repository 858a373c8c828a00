-- The rows that are live if changes apply in the order of their commit times.
-- uses: changes/keyed_images
SELECT id, name, email, created_at, epoch_ms(commit_ms) AS committed_at
FROM keyed_images
WINDOW newest AS (PARTITION BY id ORDER BY commit_ms DESC, image_rank DESC)
QUALIFY row_number() OVER newest = 1 AND is_write
