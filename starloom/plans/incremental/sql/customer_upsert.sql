SELECT DISTINCT ON (cst_id) * EXCLUDE (raw_rank),
    CASE
        WHEN received_at IS NULL THEN 'kept'
        WHEN cst_id IN (SELECT cst_id FROM silver_customers) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM customer_records
ORDER BY cst_create_date DESC NULLS FIRST, received_at DESC NULLS LAST, raw_rank
