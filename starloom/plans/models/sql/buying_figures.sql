-- What the customer segments are learned from.
SELECT sls_cust_id AS customer_id,
    (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
    count(DISTINCT sls_ord_num) AS order_count,
    sum(sls_sales)::BIGINT AS sales_amount
FROM silver_sales SEMI JOIN silver_customers ON cst_id = sls_cust_id
WHERE sls_sales > 0 AND sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2025-01-01'
GROUP BY ALL
