-- The ids on which the member export and the replica at the time of the export disagree.
-- uses: changes/keyed_images
WITH replica AS (
    FROM keyed_images
    WHERE source_table = 'members'
        AND commit_ms <= (SELECT epoch_ms(max(dumped_at)) FROM member_dump)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND is_write
)
SELECT id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN d.id IS NULL THEN 'surplus' ELSE 'different' END
           AS finding,
       d.name AS dump_name, d.email AS dump_email, d.created_at AS dump_created_at,
       r.name AS replica_name, r.email AS replica_email, r.created_at AS replica_created_at
FROM member_dump d FULL JOIN replica r USING (id)
WHERE (d.id, d.name, d.email, d.created_at) IS DISTINCT FROM (r.id, r.name, r.email, r.created_at)
