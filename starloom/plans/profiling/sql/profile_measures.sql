SELECT sls_sales, sls_quantity, sls_price, count(*) AS row_count,
    row_number() OVER (ORDER BY sls_sales, sls_quantity, sls_price) AS sort_position
FROM crm_sales_details
WHERE (sls_quantity::BIGINT * sls_price = sls_sales) IS NOT TRUE
GROUP BY sls_sales, sls_quantity, sls_price
