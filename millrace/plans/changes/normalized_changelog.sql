-- The changelog of the real transitions.
-- uses: changes/transitions
SELECT partition_no, msg_offset, if(old_row IS NULL, '+I', '+U') AS row_kind, id, live_row.*
FROM transitions WHERE live_row IS NOT NULL
UNION ALL
SELECT partition_no, msg_offset, if(live_row IS NULL, '-D', '-U'), id, old_row.*
FROM transitions WHERE old_row IS NOT NULL
