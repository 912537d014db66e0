SELECT 'dq_sales_product_ref' AS check_name, COLUMNS('^sls_')
FROM silver_sales ANTI JOIN silver_products ON prd_key = sls_prd_key
UNION ALL
SELECT 'dq_sales_customer_ref', COLUMNS('^sls_')
FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
