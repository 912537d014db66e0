SELECT COLUMNS('^sls_'), TIMESTAMP '2025-01-01' AS dwh_created_at
FROM sales_lines
WHERE received_at IS NULL
