-- What the demand forecast is set beside.
WITH lines AS (
    SELECT category_id, date_trunc('month', sls_order_dt)::DATE AS month, sls_quantity,
        unnest([DATE '2024-08-01', DATE '2024-09-01', DATE '2024-10-01']) AS order_month
    FROM silver_sales JOIN dim_products ON product_number = sls_prd_key
    WHERE sls_quantity > 0
)
SELECT category_id, order_month,
    sum(if(month = order_month, sls_quantity, 0))::BIGINT AS actual_quantity,
    sum(if(month = DATE '2024-07-01', sls_quantity, 0))::BIGINT AS baseline_quantity
FROM lines
GROUP BY ALL
HAVING min(month) < DATE '2024-08-01'
