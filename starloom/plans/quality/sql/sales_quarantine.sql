WITH explained AS (
    SELECT if(received_at IS NULL, 'crm_sales_details', 'crm_sales_delta') AS source_table,
        raw.* EXCLUDE (received_at),
        concat_ws(
            ',',
            if(sls_ord_num IS NULL OR sls_prd_key IS NULL, 'missing_key', NULL),
            if(impossible, 'impossible_date', NULL),
            if(sls_order_dt IS NULL, 'no_order_date', NULL),
            if(bad_measures, 'bad_measures', NULL),
            if(unknown_product, 'unknown_product', NULL),
            if(unknown_customer, 'unknown_customer', NULL)
        ) AS reasons
    FROM judged_lines
)
SELECT * FROM explained WHERE reasons <> ''
