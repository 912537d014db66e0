WITH dated AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt,
        (SELECT min(prd_start_dt) FROM silver_products WHERE prd_key = sls_prd_key)
            AS product_since,
        (SELECT min(cst_create_date) FROM crm_cust_info WHERE cst_id = sls_cust_id)
            AS customer_since
    FROM silver_sales
)
SELECT *, (sls_order_dt < product_since) IS TRUE AS before_product,
    (sls_order_dt < customer_since) IS TRUE AS before_customer
FROM dated
WHERE before_product OR before_customer
