-- Each change and id for which the row after the whole change differs from the row before it.
-- uses: changes/keyed_images
SELECT partition_no, msg_offset, arrived_at, change_no, id, live_row,
       lag(live_row) OVER (PARTITION BY id ORDER BY change_no) AS old_row
FROM (
    FROM keyed_images
    QUALIFY row_number() OVER (PARTITION BY id, change_no ORDER BY image_no DESC) = 1
)
QUALIFY old_row IS DISTINCT FROM live_row
