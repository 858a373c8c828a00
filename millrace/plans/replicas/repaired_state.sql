-- Each exported or replicated member, with the event that repairs it and its row afterwards.
-- uses: changes/dump_differences
SELECT id,
       CASE finding WHEN 'missing' THEN 'c' WHEN 'surplus' THEN 'd' WHEN 'different' THEN 'u' END
           AS op,
       replica_name AS before_name, replica_email AS before_email,
       replica_created_at AS before_created_at, dumped_at IS NOT NULL AS is_live,
       name, email, created_at
FROM member_dump FULL JOIN dump_differences USING (id)
