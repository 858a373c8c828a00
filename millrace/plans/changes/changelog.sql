-- The typed changelog.
-- uses: changes/images
SELECT partition_no, msg_offset, image_no, row_kind, id, name, email, created_at,
       arrived_at, ts_ms, source_db, source_table
FROM images
