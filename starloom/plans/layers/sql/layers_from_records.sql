-- A list of WITH entries: all three layers, with the sound CSV records as the only input.
crm_cust_info AS (SELECT COLUMNS('^cst_') FROM bronze_load_customers),
crm_sales_details AS (SELECT COLUMNS('^sls_') FROM bronze_load_sales),
crm_prd_info AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS prd_id, fields[2] AS prd_key, fields[3] AS prd_nm,
        TRY_CAST(fields[4] AS INTEGER) AS prd_cost, fields[5] AS prd_line,
        TRY_CAST(fields[6] AS DATE) AS prd_start_dt, TRY_CAST(fields[7] AS DATE) AS prd_end_dt
    FROM sound_records
    WHERE target_table = 'crm_prd_info'
),
erp_cust_az12 AS (
    SELECT fields[1] AS cid, TRY_CAST(fields[2] AS DATE) AS bdate, fields[3] AS gen
    FROM sound_records
    WHERE target_table = 'erp_cust_az12'
),
erp_loc_a101 AS (
    SELECT fields[1] AS cid, fields[2] AS cntry
    FROM sound_records
    WHERE target_table = 'erp_loc_a101'
),
erp_px_cat_g1v2 AS (
    SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance
    FROM sound_records
    WHERE target_table = 'erp_px_cat_g1v2'
),
@layers_from_bronze
