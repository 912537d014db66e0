SELECT sls_ord_num, sls_prd_key, nullif(n, 0) AS sls_order_dt, sls_ship_dt, sls_due_dt,
    n < 1 AS nonpositive,
    length(n::VARCHAR) <> 8 AS wrong_length,
    n NOT BETWEEN 19000101 AND 20250101 AS out_of_range,
    (n > least(sls_ship_dt, sls_due_dt)) IS TRUE AS misordered
FROM (SELECT * RENAME (sls_order_dt AS n) FROM crm_sales_details)
WHERE nonpositive OR wrong_length OR out_of_range OR misordered
