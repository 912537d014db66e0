WITH tested (check_name, key_value, known) AS (
    SELECT 'profile_sales_product_ref', sls_prd_key,
        sls_prd_key IN (SELECT prd_key FROM silver_products)
    FROM crm_sales_details
    UNION ALL
    SELECT 'profile_sales_customer_ref', sls_cust_id::VARCHAR,
        sls_cust_id IN (SELECT cst_id FROM silver_customers)
    FROM crm_sales_details
    UNION ALL
    SELECT 'profile_demographic_ref', cid, cid IN (SELECT cst_key FROM silver_customers)
    FROM silver_demographics
    UNION ALL
    SELECT 'profile_location_ref', cid, cid IN (SELECT cst_key FROM silver_customers)
    FROM silver_locations
)
SELECT check_name, key_value, count(*) AS row_count, known IS NOT NULL AS certain
FROM tested
WHERE known IS NOT TRUE
GROUP BY ALL
