SELECT prd_key, prd_start_dt, prd_end_dt, lag(prd_end_dt) OVER history AS prev_end_dt
FROM silver_products
WINDOW history AS (PARTITION BY prd_key ORDER BY prd_start_dt, prd_end_dt)
QUALIFY prev_end_dt >= prd_start_dt
