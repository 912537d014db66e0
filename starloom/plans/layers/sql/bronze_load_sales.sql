SELECT file_name, line_no,
    fields[1] AS sls_ord_num,
    fields[2] AS sls_prd_key,
    TRY_CAST(fields[3] AS BIGINT) AS sls_cust_id,
    TRY_CAST(fields[4] AS INTEGER) AS sls_order_dt,
    TRY_CAST(fields[5] AS INTEGER) AS sls_ship_dt,
    TRY_CAST(fields[6] AS INTEGER) AS sls_due_dt,
    TRY_CAST(fields[7] AS INTEGER) AS sls_sales,
    TRY_CAST(fields[8] AS INTEGER) AS sls_quantity,
    TRY_CAST(fields[9] AS INTEGER) AS sls_price
FROM sound_records
WHERE target_table = 'crm_sales_details'
