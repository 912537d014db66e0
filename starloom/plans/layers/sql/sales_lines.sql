-- Extracted and delivered sales lines, cleaned, beside their raw values.
WITH lines AS (
    SELECT r AS raw, sls_quantity * abs(sls_price::BIGINT) AS expected,
        [
            if(length(n::VARCHAR) = 8 AND n > 0, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
        ] AS days,
        [n FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt] IF length(n::VARCHAR) = 8] AS attempts
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta) AS r
)
SELECT raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id,
    days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
    if(raw.sls_sales > 0 AND (raw.sls_sales = expected) IS NOT FALSE, raw.sls_sales, expected)
        AS sls_sales,
    raw.sls_quantity,
    if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0))
        AS sls_price,
    raw.received_at,
    len(attempts) > list_count(days) AS impossible,
    raw
FROM lines
