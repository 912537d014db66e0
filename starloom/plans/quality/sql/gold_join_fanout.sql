SELECT cst_id, count(*) AS row_count,
    (SELECT count(*) FROM silver_demographics WHERE cid = cst_key) AS demographic_rows,
    (SELECT count(*) FROM silver_locations WHERE cid = cst_key) AS location_rows
FROM customer_combinations
GROUP BY cst_id, cst_key
HAVING row_count > 1
