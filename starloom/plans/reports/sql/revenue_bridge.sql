WITH years AS (
    SELECT sls_cust_id, year(sls_order_dt)::INTEGER AS order_year,
        ifnull(sum(sls_sales), 0) AS amount
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt BETWEEN '1900-01-01' AND '2025-01-01'
    GROUP BY ALL
),
year_before AS (SELECT sls_cust_id, order_year + 1 AS order_year, amount AS prior FROM years),
debuts AS (SELECT sls_cust_id, min(order_year) AS first_year FROM years GROUP BY ALL)
SELECT order_year,
    CASE
        WHEN amount IS NULL THEN 'lost'
        WHEN order_year = first_year THEN 'new'
        WHEN prior IS NULL THEN 'returned'
        ELSE ['shrank', 'steady', 'grew'][sign(amount - prior) + 2]
    END AS movement,
    count(*) AS customer_count,
    sum(ifnull(amount, 0) - ifnull(prior, 0))::BIGINT AS amount_change
FROM years
FULL JOIN year_before USING (sls_cust_id, order_year)
JOIN debuts USING (sls_cust_id)
WHERE order_year < 2025
GROUP BY ALL
