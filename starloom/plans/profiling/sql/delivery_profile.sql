WITH versions AS (
    SELECT 'crm_prd_info' AS source_table, * FROM crm_prd_info
    UNION ALL SELECT 'crm_prd_delta', COLUMNS('^prd_') FROM crm_prd_delta
)
SELECT 'product_validity' AS check_name, source_table, prd_id, prd_key, prd_start_dt, prd_end_dt,
    lead(prd_start_dt - 1) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line, prd_end_dt,
            source_table = 'crm_prd_delta'
    ) AS recomputed_end_dt
FROM versions SEMI JOIN crm_prd_delta USING (prd_key)
UNION ALL BY NAME
SELECT 'date_bounds' AS check_name, 'crm_sales_delta' AS source_table,
    sls_ord_num, sls_prd_key, sls_order_dt
FROM crm_sales_delta
WHERE sls_order_dt NOT BETWEEN 20240501 AND 20241231
