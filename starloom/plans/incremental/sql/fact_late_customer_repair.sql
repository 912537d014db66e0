SELECT f.* EXCLUDE (received_at, sls_cust_id) REPLACE (k.customer_key AS customer_key), customer_id
FROM linked_lines AS f JOIN dim_customers_stable_keys AS k ON customer_id = sls_cust_id
WHERE received_at IS NULL AND f.customer_key IS NULL AND is_new
