WITH lines AS (
    SELECT sls_ord_num, sls_prd_key, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM crm_sales_details
    WHERE sls_ord_num || sls_prd_key IS NOT NULL
    GROUP BY sls_ord_num, sls_prd_key
)
SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT sls_ord_num) FROM lines) / (a.orders * b.orders) AS lift
FROM lines AS a JOIN lines AS b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY a.sls_prd_key, b.sls_prd_key, a.orders, b.orders
HAVING shared_orders >= 3
