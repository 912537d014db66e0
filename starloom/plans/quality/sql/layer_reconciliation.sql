WITH entries AS (
    SELECT sls_order_dt AS day, 1 AS line, raw.sls_sales AS raw_amount, sls_sales AS amount
    FROM sales_lines
    WHERE received_at IS NULL
    UNION ALL BY NAME
    SELECT order_date AS day, 1 AS fact, sales_amount, product_key + customer_key AS links
    FROM fact_sales
)
SELECT date_trunc('month', day)::DATE AS order_month,
    count(line) AS bronze_rows,
    ifnull(sum(raw_amount), 0)::BIGINT AS bronze_amount,
    ifnull(sum(amount), 0)::BIGINT AS silver_amount,
    count(fact) AS gold_rows,
    ifnull(sum(sales_amount), 0)::BIGINT AS gold_amount,
    ifnull(sum(sales_amount) FILTER (links IS NULL), 0)::BIGINT AS unlinked_amount
FROM entries
GROUP BY ALL
