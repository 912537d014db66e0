SELECT DISTINCT ON (cst_id) COLUMNS('^cst_'),
    count(*) OVER same_id AS rows_seen, max(received_at) OVER same_id AS last_received_at
FROM customer_records
WHERE received_at IS NOT NULL
WINDOW same_id AS (PARTITION BY cst_id)
ORDER BY cst_create_date DESC NULLS FIRST, raw_rank
