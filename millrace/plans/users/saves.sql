-- The typed records of the user topic.
-- uses: topics/parsed_messages
SELECT partition_no, msg_offset, arrived_at,
       TRY_CAST(regexp_extract(doc ->> 'id', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id,
       doc ->> 'username' AS username, doc ->> 'email' AS email,
       date_trunc('millisecond', TRY_CAST(regexp_extract(
           doc ->> 'created_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?$'
       ) AS TIMESTAMP)) AS created_at
FROM parsed_messages
WHERE topic = 'user_topic' AND doc IS NOT NULL
