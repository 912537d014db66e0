SELECT 'dim_customers' AS view_name, count(*) AS row_count, max(customer_key) AS max_key,
    count(*) - (SELECT count(DISTINCT customer_key) FROM fact_sales) AS unlinked_rows
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), max(product_key),
    count(*) - (SELECT count(DISTINCT product_key) FROM fact_sales)
FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), NULL, count(*) - count(product_key + customer_key)
FROM fact_sales
