WITH earners AS (
    SELECT year(sls_order_dt)::INTEGER AS order_year, sls_prd_key AS product_number,
        sum(sls_sales)::BIGINT AS sales_amount
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY ALL
    HAVING sales_amount > 0
),
ranked AS (
    SELECT *, sum(sales_amount) OVER (PARTITION BY order_year) AS whole,
        sum(sales_amount) OVER (PARTITION BY order_year ORDER BY sales_amount DESC, product_number)
            AS so_far
    FROM earners
)
SELECT order_year, product_number, sales_amount, so_far / whole AS cumulative_share,
    CASE
        WHEN (so_far - sales_amount) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - sales_amount) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
