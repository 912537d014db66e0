WITH summary AS (
    SELECT product_key, product_number, category,
        count(f.product_key) AS line_count,
        count(DISTINCT customer_key) AS customer_count,
        ifnull(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
        ifnull(sum(f.sales_amount - quantity::BIGINT * cost), 0)::BIGINT AS margin
    FROM dim_products LEFT JOIN fact_sales AS f USING (product_key)
    GROUP BY product_key, product_number, category
)
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY category), 0) AS category_share
FROM summary
