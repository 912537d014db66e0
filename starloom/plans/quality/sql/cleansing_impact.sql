WITH kept_customers AS (
    SELECT DISTINCT ON (cst_id) * FROM crm_cust_info
    ORDER BY cst_create_date DESC NULLS FIRST,
        cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
),
pairs (table_name, before, after) AS (
    SELECT 'crm_cust_info', [UNPACK(COLUMNS(r.*)::VARCHAR)], [UNPACK(COLUMNS(s.*)::VARCHAR)]
    FROM kept_customers AS r JOIN silver_customers AS s ON r.cst_id = s.cst_id
    UNION ALL
    SELECT 'crm_prd_info', [UNPACK(COLUMNS('^prd_')::VARCHAR)], [
        prd_id::VARCHAR, prd_key[7:], prd_nm, ifnull(prd_cost, 0)::VARCHAR, standard_value,
        prd_start_dt::VARCHAR, recomputed_end_dt::VARCHAR
    ]
    FROM profile_products
    JOIN profile_code_values ON column_name = 'prd_line' AND raw_value IS NOT DISTINCT FROM prd_line
    UNION ALL
    SELECT 'crm_sales_details', [
        raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id::VARCHAR, raw.sls_order_dt::VARCHAR,
        raw.sls_ship_dt::VARCHAR, raw.sls_due_dt::VARCHAR, raw.sls_sales::VARCHAR,
        raw.sls_quantity::VARCHAR, raw.sls_price::VARCHAR
    ], [
        sls_ord_num, sls_prd_key, sls_cust_id::VARCHAR, strftime(sls_order_dt, '%Y%m%d'),
        strftime(sls_ship_dt, '%Y%m%d'), strftime(sls_due_dt, '%Y%m%d'), sls_sales::VARCHAR,
        sls_quantity::VARCHAR, sls_price::VARCHAR
    ]
    FROM sales_lines
    WHERE received_at IS NULL
    UNION ALL
    SELECT 'erp_cust_az12', [cid, bdate::VARCHAR, gen], [
        regexp_replace(cid, '^NAS', ''), if(bdate <= DATE '2025-01-01', bdate, NULL)::VARCHAR,
        standard_value
    ]
    FROM erp_cust_az12
    JOIN profile_code_values ON column_name = 'gen' AND raw_value IS NOT DISTINCT FROM gen
    UNION ALL
    SELECT 'erp_loc_a101', [cid, cntry], [translate(cid, '-', ''), standard_value]
    FROM erp_loc_a101
    JOIN profile_code_values ON column_name = 'cntry' AND raw_value IS NOT DISTINCT FROM cntry
    UNION ALL
    SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*))], [UNPACK(COLUMNS(*))] FROM erp_px_cat_g1v2
)
SELECT table_name, column_name,
    count(before) AS rows_compared,
    count(*) FILTER (before[place] IS NULL AND after[place] IS NOT NULL) AS filled,
    count(*) FILTER (before[place] IS NOT NULL AND after[place] IS NULL) AS blanked,
    count(*) FILTER (before[place] <> after[place]) AS rewritten,
    rows_compared - filled - blanked - rewritten AS unchanged
FROM declared_columns LEFT JOIN pairs USING (table_name)
GROUP BY table_name, column_name
