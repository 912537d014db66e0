SELECT COLUMNS('^sls_') FROM silver_sales
WHERE (
    sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
    AND sls_sales = sls_quantity::HUGEINT * sls_price
) IS NOT TRUE
