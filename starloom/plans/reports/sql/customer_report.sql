SELECT customer_key, customer_id, country,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT product_key) AS product_count,
    ifnull(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    rank() OVER (ORDER BY ifnull(sum(f.sales_amount), 0) DESC) AS sales_rank
FROM dim_customers LEFT JOIN fact_sales AS f USING (customer_key)
GROUP BY customer_key, customer_id, country
