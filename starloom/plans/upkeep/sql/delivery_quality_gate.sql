WITH customers_offered AS (
    SELECT COLUMNS('^cst_'), TIMESTAMP '2025-01-01' AS dwh_created_at FROM customer_upsert
),
products_offered AS (
    SELECT * EXCLUDE (received_at), TIMESTAMP '2025-01-01' AS dwh_created_at
    FROM product_history_merge
),
sales_offered AS (
    SELECT COLUMNS('^sls_'), TIMESTAMP '2025-01-01' AS dwh_created_at FROM sales_upsert
),
customer_gate AS (
    WITH earlier AS (FROM silver_quality_report),
    silver_customers AS (FROM customers_offered),
    later AS (@rechecked_silver)
    FROM (@gate_decision)
),
customers_published AS (
    FROM customers_offered WHERE 'published' IN (SELECT status FROM customer_gate)
    UNION ALL FROM silver_customers WHERE 'held' IN (SELECT status FROM customer_gate)
),
product_gate AS (
    WITH earlier AS (FROM customer_gate SELECT check_name, violations),
    silver_customers AS (FROM customers_published),
    silver_products AS (FROM products_offered),
    later AS (@rechecked_silver)
    FROM (@gate_decision)
),
products_published AS (
    FROM products_offered WHERE 'published' IN (SELECT status FROM product_gate)
    UNION ALL FROM silver_products WHERE 'held' IN (SELECT status FROM product_gate)
),
sales_gate AS (
    WITH earlier AS (FROM product_gate SELECT check_name, violations),
    silver_customers AS (FROM customers_published),
    silver_products AS (FROM products_published),
    silver_sales AS (FROM sales_offered),
    later AS (@rechecked_silver)
    FROM (@gate_decision)
),
sales_published AS (
    FROM sales_offered WHERE 'published' IN (SELECT status FROM sales_gate)
    UNION ALL FROM silver_sales WHERE 'held' IN (SELECT status FROM sales_gate)
)
SELECT 'crm_cust_delta' AS delivery, * EXCLUDE (violations),
    (SELECT count(*) FROM customers_published) AS published_rows
FROM customer_gate
UNION ALL
SELECT 'crm_prd_delta', * EXCLUDE (violations), (SELECT count(*) FROM products_published)
FROM product_gate
UNION ALL
SELECT 'crm_sales_delta', * EXCLUDE (violations), (SELECT count(*) FROM sales_published)
FROM sales_gate
