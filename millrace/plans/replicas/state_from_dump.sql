-- The member export with the changes committed after it applied.
-- uses: changes/keyed_images
WITH later AS (
    FROM keyed_images
    WHERE source_table = 'members'
        AND coalesce(commit_ms > (SELECT epoch_ms(max(dumped_at)) FROM member_dump), true)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1
)
SELECT id, name, email, created_at FROM later WHERE is_write
UNION ALL
SELECT id, name, email, created_at FROM member_dump ANTI JOIN later USING (id)
