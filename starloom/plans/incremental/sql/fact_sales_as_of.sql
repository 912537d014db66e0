SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
    sls_sales AS sales_amount, sls_quantity AS quantity,
    prd_id AS product_id, cat_id AS category_id, prd_cost AS cost,
    sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM silver_sales
LEFT JOIN LATERAL (
    SELECT prd_id, cat_id, prd_cost
    FROM silver_products
    WHERE prd_key = sls_prd_key
        AND sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, sls_order_dt)
    ORDER BY prd_start_dt DESC, prd_id, cat_id, prd_cost
    LIMIT 1
) ON true
