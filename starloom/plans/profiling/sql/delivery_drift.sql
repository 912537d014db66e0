WITH delivered AS (
    WITH crm_cust_info AS (FROM crm_cust_delta),
    crm_prd_info AS (FROM crm_prd_delta),
    crm_sales_details AS (FROM crm_sales_delta),
    raw_rows AS (@raw_rows),
    raw_cells AS (@raw_cells)
    FROM (@cell_patterns)
),
paired AS (
    SELECT table_name, column_name, pattern, sum(old) AS old, sum(new) AS new
    FROM (
        SELECT *, row_count AS old, 0 AS new FROM cell_patterns
        UNION ALL SELECT *, 0, row_count FROM delivered
    )
    WHERE table_name LIKE 'crm%'
    GROUP BY ALL
),
shares AS (
    SELECT *, old / nullif(sum(old) OVER own, 0) - new / nullif(sum(new) OVER own, 0) AS gap
    FROM paired
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, sum(old)::BIGINT AS extracted_rows,
    sum(new)::BIGINT AS delivered_rows, sum(if(old = 0, new, 0))::BIGINT AS novel_rows,
    sum(abs(gap)) / 2 AS distance
FROM shares
GROUP BY ALL
