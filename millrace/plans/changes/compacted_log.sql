-- The messages that hold the last image of some id.
-- uses: changes/envelopes
-- uses: changes/keyed_images
SELECT partition_no, msg_offset, arrived_at, op,
       CASE WHEN op IN ('u', 'd') THEN before_id END AS before_id,
       CASE WHEN op <> 'd' THEN after_id END AS after_id
FROM envelopes
WHERE change_no IN (SELECT max(change_no) FROM keyed_images GROUP BY id)
