SELECT if(table_name = 'crm_cust_info', 'profile_customer_key', 'profile_product_key')
        AS check_name,
    cells[1]::BIGINT AS key_value, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM raw_rows
WHERE table_name IN ('crm_cust_info', 'crm_prd_info')
GROUP BY ALL
HAVING count(cells[1]) <> 1
