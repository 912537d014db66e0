SELECT COLUMNS('^sls_') FROM silver_sales ANTI JOIN winning_lines USING (sls_ord_num, sls_prd_key)
UNION ALL BY NAME
FROM winning_lines
