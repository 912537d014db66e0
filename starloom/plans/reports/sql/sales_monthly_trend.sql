WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
        ifnull(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM sales_star
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    sum(m.sales_amount) OVER (
        PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month
    )::BIGINT AS year_to_date,
    earlier.sales_amount AS prior_year_amount,
    if(prior_year_amount > 0, (m.sales_amount - prior_year_amount) / prior_year_amount, NULL)
        AS growth
FROM months AS m
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM m.category
    AND earlier.order_month + INTERVAL 1 YEAR = m.order_month
