WITH old AS (SELECT customer_id, min(customer_key) AS old_key FROM dim_customers GROUP BY ALL)
SELECT cst_id AS customer_id,
    ifnull(
        old_key,
        (SELECT count(*) FROM dim_customers)
            + row_number() OVER (PARTITION BY old_key IS NULL ORDER BY cst_id)
    ) AS customer_key,
    cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
    old_key IS NULL AS is_new
FROM customer_upsert LEFT JOIN old ON old.customer_id = cst_id
