-- The change messages that a replica skips in whole or in part, and why.
-- uses: changes/envelopes
SELECT partition_no, msg_offset, arrived_at,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
            WHEN NOT is_change THEN 'missing_image'
            WHEN op IN ('u', 'd') AND before_id IS NULL THEN 'null_key'
            WHEN op <> 'd' AND after_id IS NULL THEN 'null_key' END AS reason
FROM envelopes
WHERE reason IS NOT NULL
