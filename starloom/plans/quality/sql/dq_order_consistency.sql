SELECT sls_ord_num, count(*) AS line_count,
    min(sls_cust_id) AS lowest_cust_id, max(sls_cust_id) AS highest_cust_id,
    min(sls_order_dt) AS first_order_dt, max(sls_order_dt) AS last_order_dt,
    concat_ws(
        ',',
        if(count(DISTINCT sls_cust_id) > 1, 'customer', NULL),
        if(count(DISTINCT sls_order_dt) > 1, 'order_date', NULL)
    ) AS conflicts
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING conflicts <> ''
