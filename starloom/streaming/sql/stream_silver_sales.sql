SELECT DISTINCT ON (struct_update(raw, received_at := 0)) COLUMNS('^sls_')
FROM sales_lines
WHERE received_at IS NOT NULL AND NOT impossible
