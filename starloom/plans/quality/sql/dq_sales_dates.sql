SELECT COLUMNS('^sls_')
FROM silver_sales
WHERE (
    year(sls_order_dt) >= 1900
    AND sls_ship_dt BETWEEN sls_order_dt AND DATE '2025-01-01'
    AND sls_due_dt BETWEEN sls_order_dt AND DATE '2025-01-01'
) IS NOT TRUE
