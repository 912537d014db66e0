SELECT
    if(grouping(order_year) = 0, 'y', '-')
        || if(grouping(country) = 0, 'c', '-')
        || if(grouping(category) = 0, 'p', '-') AS grouped_by,
    order_year, country, category,
    count(*) AS line_count,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    ifnull(sum(quantity), 0)::BIGINT AS quantity,
    ifnull(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM sales_star)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
