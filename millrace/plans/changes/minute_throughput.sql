-- The operations and distinct touched ids per minute and source table.
-- uses: changes/envelopes
-- uses: changes/images
SELECT date_trunc('minute', i.arrived_at) AS window_start, i.source_db, i.source_table,
       count(*) FILTER (op = 'r') AS snapshot_reads, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (row_kind = '+U') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(DISTINCT id) AS unique_keys
FROM images i JOIN envelopes USING (change_no)
GROUP BY ALL
