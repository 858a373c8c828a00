-- The row images of all changes. image_rank gives their arrival order.
-- uses: changes/envelopes
SELECT partition_no, msg_offset, arrived_at, ts_ms, source_db, source_table, change_no,
       coalesce(ts_ms, epoch_ms(arrived_at)) AS commit_ms,
       image_no, 2 * change_no + image_no AS image_rank, row_kind, side = 'after' AS is_write,
       CASE side WHEN 'after' THEN after_id ELSE before_id END AS id,
       doc -> side ->> 'name' AS name, doc -> side ->> 'email' AS email,
       doc -> side ->> 'created_at' AS created_at
FROM envelopes
JOIN (
    VALUES ('c', 'after', '+I', 0), ('r', 'after', '+I', 0), ('u', 'before', '-U', 0),
           ('u', 'after', '+U', 1), ('d', 'before', '-D', 0)
) kinds (op, side, row_kind, image_no) USING (op)
WHERE is_change
