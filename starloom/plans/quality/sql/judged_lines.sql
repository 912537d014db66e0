-- Extracted and delivered sales lines with the verdicts on their measures and keys.
SELECT *,
    (
        sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
        AND sls_sales = sls_quantity::HUGEINT * sls_price
    ) IS NOT TRUE AS bad_measures,
    NOT EXISTS (FROM silver_products WHERE prd_key = sls_prd_key) AS unknown_product,
    NOT EXISTS (FROM silver_customers WHERE cst_id = sls_cust_id) AS unknown_customer
FROM sales_lines
