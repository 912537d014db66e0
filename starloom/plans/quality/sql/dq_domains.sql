WITH cells (check_name, bad_value, allowed) AS (
    SELECT 'dq_customer_gender', cst_gndr, ['Female', 'Male'] FROM silver_customers
    UNION ALL
    SELECT 'dq_customer_marital', cst_marital_status, ['Single', 'Married'] FROM silver_customers
    UNION ALL
    SELECT 'dq_product_line', prd_line, ['Mountain', 'Road', 'Touring', 'Other Sales']
    FROM silver_products
    UNION ALL
    SELECT 'dq_demographic_gender', gen, ['Female', 'Male'] FROM silver_demographics
    UNION ALL
    SELECT 'dq_location_country', cntry, ['Germany', 'United States'] FROM silver_locations
)
SELECT check_name, bad_value, count(*) AS row_count
FROM cells
WHERE bad_value <> 'n/a' AND NOT list_contains(allowed, bad_value)
GROUP BY ALL
