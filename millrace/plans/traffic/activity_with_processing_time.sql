-- The activity records, with their arrival as processing time.
-- uses: traffic/activity
SELECT partition_no, msg_offset, id, username, arrived_at AS proc_time FROM activity
