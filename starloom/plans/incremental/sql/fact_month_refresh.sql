WITH states (day, amount, is_after) AS (
    SELECT order_date, sales_amount, false FROM fact_sales
    UNION ALL
    SELECT sls_order_dt, sls_sales, true
    FROM sales_upsert
    LEFT JOIN dim_products ON product_number = sls_prd_key
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
),
months AS (
    SELECT date_trunc('month', day)::DATE AS order_month,
        count(*) FILTER (NOT is_after) AS rows_before,
        count(*) FILTER (is_after) AS rows_after,
        ifnull(sum(amount) FILTER (NOT is_after), 0)::BIGINT AS amount_before,
        ifnull(sum(amount) FILTER (is_after), 0)::BIGINT AS amount_after
    FROM states
    GROUP BY ALL
),
touched AS (
    SELECT sls_order_dt FROM winning_lines
    UNION
    SELECT sls_order_dt FROM silver_sales SEMI JOIN winning_lines USING (sls_ord_num, sls_prd_key)
)
SELECT *, EXISTS (
    FROM touched WHERE date_trunc('month', sls_order_dt)::DATE IS NOT DISTINCT FROM order_month
) AS rewritten
FROM months
