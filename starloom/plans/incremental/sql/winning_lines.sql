-- The delivered line that counts for each order and product.
SELECT DISTINCT ON (sls_ord_num, sls_prd_key) * EXCLUDE (impossible, raw)
FROM sales_lines
WHERE received_at IS NOT NULL AND NOT impossible AND sls_ord_num || sls_prd_key IS NOT NULL
ORDER BY received_at DESC, raw.sls_cust_id, raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt,
    raw.sls_sales, raw.sls_quantity, raw.sls_price
