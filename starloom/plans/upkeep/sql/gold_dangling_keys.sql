WITH unreached (dimension_name, key_value, sales_amount) AS (
    SELECT 'dim_customers', customer_key, sales_amount FROM sales_star
    WHERE customer_key IS NULL OR customer_id IN (SELECT cst_id FROM erasure_requests)
    UNION ALL
    SELECT 'dim_products', product_key, sales_amount FROM sales_star
    WHERE product_key IS NULL OR product_id IN (SELECT prd_id FROM crm_prd_delta)
)
SELECT dimension_name, key_value, if(key_value IS NULL, 'unlinked', 'dangling') AS fault,
    count(*) AS fact_rows, ifnull(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM unreached
GROUP BY ALL
