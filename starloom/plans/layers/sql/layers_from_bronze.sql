-- A list of WITH entries: silver and gold over whatever stands in for the six raw tables.
crm_cust_delta AS (SELECT NULL::TIMESTAMP AS received_at WHERE false),
crm_sales_delta AS (SELECT NULL::TIMESTAMP AS received_at WHERE false),
customer_records AS (@customer_records),
sales_lines AS (@sales_lines),
silver_customers AS (@silver_customers),
silver_products AS (@silver_products),
silver_sales AS (@silver_sales),
silver_demographics AS (@silver_demographics),
silver_locations AS (@silver_locations),
silver_categories AS (@silver_categories),
customer_combinations AS (@customer_combinations),
dim_customers AS (@dim_customers),
dim_products AS (@dim_products),
linked_lines AS (@linked_lines),
fact_sales AS (@fact_sales)
