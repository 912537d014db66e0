SELECT sls_ord_num, sls_prd_key, count(*) AS duplicate_count
FROM silver_sales
GROUP BY ALL
HAVING count(sls_ord_num || sls_prd_key) <> 1
