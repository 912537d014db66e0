WITH repeated AS (
    SELECT product_number, count(*) AS dimension_rows, count(DISTINCT category_id) AS category_ids
    FROM dim_products
    GROUP BY ALL
    HAVING count(product_number) > 1
)
SELECT product_number, dimension_rows, category_ids,
    count(sls_prd_key) AS sales_lines,
    count(sls_prd_key) * (dimension_rows - 1) AS extra_rows,
    ifnull(sum(sls_sales), 0)::BIGINT * (dimension_rows - 1) AS extra_amount
FROM repeated LEFT JOIN silver_sales ON sls_prd_key = product_number
GROUP BY product_number, dimension_rows, category_ids
