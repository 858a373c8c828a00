-- The live rows of each source table.
-- uses: changes/keyed_images
SELECT source_db, source_table, id, name, email, created_at
FROM keyed_images
WINDOW newest AS (PARTITION BY source_db, source_table, id ORDER BY image_rank DESC)
QUALIFY row_number() OVER newest = 1 AND is_write
