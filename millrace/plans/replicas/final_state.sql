-- The rows that are live after all changes.
-- uses: changes/keyed_images
SELECT id, name, email, created_at
FROM keyed_images
QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND is_write
