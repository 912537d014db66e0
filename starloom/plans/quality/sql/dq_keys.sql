WITH keys (check_name, key_value) AS (
    SELECT 'dq_customer_key', cst_id::VARCHAR FROM silver_customers
    UNION ALL SELECT 'dq_product_key', prd_id::VARCHAR FROM silver_products
    UNION ALL SELECT 'dq_demographic_key', cid FROM silver_demographics
    UNION ALL SELECT 'dq_location_key', cid FROM silver_locations
    UNION ALL SELECT 'dq_category_key', id FROM silver_categories
)
SELECT *, count(*) AS duplicate_count FROM keys GROUP BY ALL HAVING count(key_value) <> 1
