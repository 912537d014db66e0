-- What the repeat purchase scores are set beside.
SELECT sls_cust_id AS customer_id,
    min(DATE '2024-05-01' - sls_order_dt) FILTER (sls_order_dt < DATE '2024-05-01')::INTEGER
        AS recency_days,
    bool_or(sls_order_dt BETWEEN DATE '2024-05-01' AND DATE '2024-10-31') AS ordered_again
FROM silver_sales SEMI JOIN silver_customers ON cst_id = sls_cust_id
GROUP BY ALL
HAVING recency_days IS NOT NULL
