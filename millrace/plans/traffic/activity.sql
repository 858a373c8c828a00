-- The typed records of the activity topic.
-- uses: topics/parsed_messages
SELECT partition_no, msg_offset, arrived_at,
       TRY_CAST(regexp_extract(doc ->> 'id', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id,
       doc ->> 'username' AS username
FROM parsed_messages
WHERE topic = 'activity_topic' AND doc IS NOT NULL
