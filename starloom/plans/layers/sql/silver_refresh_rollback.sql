WITH runs AS (
    SELECT table_name, silver_rows AS first_rows,
        EXISTS (FROM sales_lines WHERE impossible) AS failed,
        CASE table_name
            WHEN 'crm_cust_info' THEN (SELECT count(DISTINCT cst_id) FROM customer_records)
            WHEN 'crm_prd_info' THEN bronze_rows + (SELECT count(*) FROM crm_prd_delta)
            WHEN 'crm_sales_details' THEN bronze_rows + (SELECT count(*) FROM crm_sales_delta)
            ELSE bronze_rows
        END AS second_rows
    FROM silver_refresh
)
SELECT table_name,
    if(failed, 'failed', 'published') AS second_run,
    if(failed, first_rows, second_rows) AS silver_rows,
    if(silver_rows > 0, if(failed, '2025-01-01', '2025-01-02'), NULL)::TIMESTAMP AS dwh_created_at
FROM runs
