WITH customers AS (FROM crm_cust_info UNION ALL SELECT COLUMNS('^cst_') FROM crm_cust_delta),
products AS (FROM crm_prd_info UNION ALL SELECT COLUMNS('^prd_') FROM crm_prd_delta),
sales AS (FROM crm_sales_details UNION ALL SELECT COLUMNS('^sls_') FROM crm_sales_delta),
second_load (layer, object_name) AS (
    WITH crm_cust_info AS (FROM customers),
    crm_prd_info AS (FROM products),
    crm_sales_details AS (FROM sales),
    @layers_from_bronze
    SELECT 'bronze', table_name FROM (@raw_rows)
    UNION ALL SELECT 'silver', table_name FROM (@silver_rows)
    UNION ALL SELECT 'gold', 'dim_customers' FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products' FROM dim_products
    UNION ALL SELECT 'gold', 'fact_sales' FROM fact_sales
)
SELECT layer, object_name, count(second_load.layer) AS row_count, row_count AS stored_rows,
    if(layer = 'silver' AND row_count > 0, TIMESTAMP '2025-01-02', NULL) AS dwh_created_at
FROM standard_objects LEFT JOIN second_load USING (layer, object_name)
GROUP BY layer, object_name
