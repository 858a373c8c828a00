-- The activity and user messages that are no records, and why.
-- uses: topics/parsed_messages
SELECT topic, partition_no, msg_offset, arrived_at,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN regexp_full_match(text, '[ \t\n\r]*') THEN 'blank'
            WHEN NOT regexp_matches(text, '^[ \t\n\r]*\{') THEN 'not_object'
            ELSE 'malformed' END AS reason
FROM parsed_messages
WHERE doc IS NULL AND topic <> 'cdc_topic'
