-- The difference between the replica at 22:00 and at 02:00.
-- uses: changes/keyed_images
WITH earlier AS (
    FROM keyed_images WHERE arrived_at <= '2024-02-29 22:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND is_write
), later AS (
    FROM keyed_images WHERE arrived_at <= '2024-03-01 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND is_write
)
SELECT id,
       CASE WHEN e.id IS NULL THEN 'insert' WHEN l.id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       e.name AS old_name, e.email AS old_email, e.created_at AS old_created_at,
       l.name AS new_name, l.email AS new_email, l.created_at AS new_created_at
FROM earlier e FULL JOIN later l USING (id)
WHERE e.fields IS DISTINCT FROM l.fields
