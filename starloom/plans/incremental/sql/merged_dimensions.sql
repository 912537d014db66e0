-- A list of WITH entries: both dimensions as a full rebuild makes them after all deliveries.
merged_customers AS (
    WITH silver_customers AS (FROM customer_upsert),
    customer_combinations AS (@customer_combinations)
    FROM (@dim_customers)
),
merged_products AS (WITH silver_products AS (FROM product_history_merge) FROM (@dim_products))
