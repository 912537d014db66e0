SELECT sls_order_dt AS order_date, count(*) AS line_count,
    ifnull(sum(sls_quantity), 0)::BIGINT AS quantity,
    ifnull(sum(sls_sales), 0)::BIGINT AS sales_amount,
    count(*) FILTER (received_at::DATE - sls_order_dt > 3) AS late_count
FROM winning_lines
GROUP BY ALL
