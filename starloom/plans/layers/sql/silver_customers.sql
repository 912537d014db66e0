SELECT DISTINCT ON (cst_id)
    * EXCLUDE (received_at, raw_rank), TIMESTAMP '2025-01-01' AS dwh_created_at
FROM customer_records
WHERE received_at IS NULL
ORDER BY cst_create_date DESC NULLS FIRST, raw_rank
