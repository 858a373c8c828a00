-- The changes and markers of the sales topic, numbered in arrival order.
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, partition_no, msg_offset) AS arrival_no,
           if(json_valid(text) AND regexp_matches(text, '^[ \t\n\r]*\{'), text, NULL) AS doc,
           doc ->> 'op' AS op,
           coalesce(
               op IN ('c', 'r', 'u', 'd')
               AND (op IN ('c', 'r') OR json_type(doc, 'before') = 'OBJECT')
               AND (op = 'd' OR json_type(doc, 'after') = 'OBJECT'),
               false
           ) AS is_change
    FROM (SELECT *, try(decode(msg_value)) AS text FROM txn_topic)
)
SELECT arrival_no, arrived_at, doc, op, is_change, doc ->> '$.source.table' AS source_table,
       CASE WHEN NOT is_change AND (doc ->> 'status') IN ('BEGIN', 'END') THEN doc ->> 'status' END
           AS marker,
       CASE WHEN is_change THEN doc ->> '$.transaction.id'
            WHEN marker IS NOT NULL THEN doc ->> 'id' END AS txn_id,
       [TRY_CAST(regexp_extract(field, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        FOR field IN doc ->> ['$.source.pos', '$.transaction.total_order', '$.event_count']]
           AS numbers,
       numbers[1] AS log_pos, numbers[2] AS total_order, numbers[3] AS event_count
FROM records
