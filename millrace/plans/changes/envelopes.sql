-- Each message of the change topic with its envelope fields, and whether it is a usable change.
-- uses: topics/parsed_messages
SELECT partition_no, msg_offset, arrived_at, msg_value, doc,
       row_number() OVER (ORDER BY arrived_at, partition_no, msg_offset) AS change_no,
       doc ->> 'op' AS op,
       TRY_CAST(regexp_extract(doc ->> 'ts_ms', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ts_ms,
       doc ->> '$.source.db' AS source_db, doc ->> '$.source.table' AS source_table,
       TRY_CAST(regexp_extract(doc ->> '$.before.id', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS before_id,
       TRY_CAST(regexp_extract(doc ->> '$.after.id', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS after_id,
       coalesce(
           op IN ('c', 'r', 'u', 'd')
           AND (op IN ('c', 'r') OR json_type(doc, 'before') = 'OBJECT')
           AND (op = 'd' OR json_type(doc, 'after') = 'OBJECT'),
           false
       ) AS is_change
FROM parsed_messages
WHERE topic = 'cdc_topic'
