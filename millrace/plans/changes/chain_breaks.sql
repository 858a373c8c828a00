-- The images that do not fit the previous image of their source and id.
-- uses: changes/keyed_images
SELECT partition_no, msg_offset, row_kind, source_db, source_table, id,
       CASE WHEN is_write THEN if(old_row IS NOT NULL, 'already_present', NULL)
            WHEN old_row IS NULL THEN 'not_present'
            WHEN old_row IS DISTINCT FROM fields THEN 'before_mismatch' END AS finding
FROM (
    SELECT *, lag(live_row) OVER chain AS old_row
    FROM keyed_images
    WINDOW chain AS (PARTITION BY source_db, source_table, id ORDER BY image_rank)
)
WHERE finding IS NOT NULL
