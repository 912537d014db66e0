SELECT sls_ord_num, sls_prd_key, raw.sls_sales AS old_sls_sales, sls_quantity,
    raw.sls_price AS old_sls_price, sls_sales, sls_price
FROM sales_lines
WHERE received_at IS NULL AND (raw.sls_sales > 0 AND raw.sls_sales = sls_sales) IS NOT TRUE
