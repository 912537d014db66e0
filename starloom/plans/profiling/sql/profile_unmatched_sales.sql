SELECT 'profile_sales_product_ref' AS check_name, *
FROM crm_sales_details
WHERE sls_prd_key <> ALL (SELECT prd_key FROM silver_products)
UNION ALL
SELECT 'profile_sales_customer_ref', *
FROM crm_sales_details
WHERE sls_cust_id <> ALL (SELECT cst_id FROM silver_customers)
