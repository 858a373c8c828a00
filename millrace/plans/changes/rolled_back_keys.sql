-- The ids whose last image to arrive leaves another row than the last committed one of its source.
-- uses: changes/keyed_images
WITH applied AS (
    FROM keyed_images QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1
), newest AS (
    FROM keyed_images
    QUALIFY row_number() OVER (
        PARTITION BY id, source_db, source_table ORDER BY commit_ms DESC, image_rank DESC
    ) = 1
)
SELECT id,
       CASE WHEN NOT a.is_write THEN 'deleted' WHEN NOT n.is_write THEN 'revived'
            ELSE 'overwritten' END AS damage,
       n.commit_ms - a.commit_ms AS stale_by_ms
FROM applied a JOIN newest n USING (id)
WHERE (a.source_db, a.source_table) IS NOT DISTINCT FROM (n.source_db, n.source_table)
    AND a.live_row IS DISTINCT FROM n.live_row
