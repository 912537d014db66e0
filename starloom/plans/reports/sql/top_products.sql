WITH sold AS (
    SELECT country, year(order_date)::INTEGER AS order_year, product_number,
        ifnull(sum(sales_amount), 0)::BIGINT AS sales_amount,
        ifnull(sum(quantity), 0)::BIGINT AS quantity
    FROM sales_star
    WHERE order_date IS NOT NULL AND product_number IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year, row_number() OVER market::INTEGER AS sales_rank,
    product_number, sales_amount, quantity
FROM sold
WINDOW market AS (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_number)
QUALIFY sales_rank <= 10
