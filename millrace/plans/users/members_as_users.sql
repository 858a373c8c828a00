-- The member export in the columns and types of the users table.
SELECT id, name AS username, email,
       date_trunc('millisecond', TRY_CAST(regexp_extract(
           created_at, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)?$'
       ) AS TIMESTAMP)) AS created_at,
       date_trunc('millisecond', dumped_at) AS updated_at
FROM member_dump
