-- The saves that create or alter a user, with the row before and after.
-- uses: users/saves
WITH steps AS (
    SELECT partition_no, msg_offset, id,
           struct_pack(s.username, s.email, s.created_at) AS saved,
           coalesce(
               lag(saved) OVER (PARTITION BY id ORDER BY arrived_at, partition_no, msg_offset),
               CASE WHEN t.id IS NOT NULL THEN struct_pack(t.username, t.email, t.created_at) END
           ) AS stored
    FROM saves s LEFT JOIN user_target t USING (id)
    WHERE id IS NOT NULL
)
SELECT partition_no, msg_offset, id, CASE WHEN stored IS NULL THEN 'c' ELSE 'u' END AS op,
       stored.username AS before_username, stored.email AS before_email,
       stored.created_at AS before_created_at,
       saved.username AS after_username, saved.email AS after_email,
       saved.created_at AS after_created_at
FROM steps
WHERE stored IS DISTINCT FROM saved
