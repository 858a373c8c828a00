-- The images of orders and lines that have an id, with the fields that their table declares.
-- uses: sales/transaction_entries
SELECT source_table, txn_id, is_entry, completed_at, arrived_at, side = 'after' AS is_write,
       row_number() OVER (ORDER BY log_pos NULLS FIRST, arrival_no, side DESC) AS log_rank,
       [TRY_CAST(regexp_extract(field, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        FOR field IN json_extract_string(
            json_extract(doc, side),
            ['id', 'amount_cents', 'member_id', 'order_id', 'item_id', 'quantity']
        )] AS fields,
       fields[1] AS id, fields[2] AS amount_cents,
       if(source_table = 'orders', fields[3], NULL) AS member_id,
       if(source_table = 'orders', doc -> side ->> 'status', NULL) AS status,
       if(source_table = 'orders', NULL, fields[4]) AS order_id,
       if(source_table = 'orders', NULL, fields[5]) AS item_id,
       if(source_table = 'orders', NULL, fields[6]) AS quantity
FROM transaction_entries
JOIN (
    VALUES ('c', 'after'), ('r', 'after'), ('u', 'before'), ('u', 'after'), ('d', 'before')
) sides (op, side) USING (op)
WHERE is_change AND source_table IN ('orders', 'order_lines') AND id IS NOT NULL
