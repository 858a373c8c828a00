-- All versions of each row, and when they were valid.
-- uses: changes/transitions
SELECT id, count(live_row) OVER in_order AS version_no, live_row.*,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to
FROM transitions
WINDOW in_order AS (PARTITION BY id ORDER BY change_no)
QUALIFY live_row IS NOT NULL
