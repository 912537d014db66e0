SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
    count(*) FILTER (list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) < 3) AS missing_dates,
    count(*) FILTER (
        sls_sales IS DISTINCT FROM raw.sls_sales OR sls_price IS DISTINCT FROM raw.sls_price
    ) AS repaired,
    count(*) FILTER (j.bad_measures) AS bad_measures,
    count(*) FILTER (unknown_product) AS unknown_products,
    count(*) FILTER (unknown_customer) AS unknown_customers
FROM judged_lines AS j
WHERE received_at IS NOT NULL
GROUP BY ALL
