WITH obstacles AS (FROM sales_lines WHERE impossible AND received_at IS NULL),
kept AS (FROM silver_rows WHERE NOT EXISTS (FROM obstacles))
SELECT table_name,
    if(EXISTS (FROM obstacles), 'failed', 'published') AS status,
    (SELECT count(*) FROM raw_rows WHERE raw_rows.table_name = t.table_name) AS bronze_rows,
    count(cells) AS silver_rows,
    count(DISTINCT cells) AS distinct_rows,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    max(cells[-1])::TIMESTAMP AS dwh_created_at
FROM (SELECT DISTINCT table_name FROM declared_columns) AS t LEFT JOIN kept USING (table_name)
GROUP BY t.table_name
