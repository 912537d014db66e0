FROM cell_patterns
WHERE column_name IN ('cst_key', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'cid', 'id')
