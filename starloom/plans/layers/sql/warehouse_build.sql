WITH @layers_from_records
SELECT fact_sales.*, product_number, category, customer_id, country, gender
FROM fact_sales
LEFT JOIN dim_products USING (product_key)
LEFT JOIN dim_customers USING (customer_key)
WHERE NOT EXISTS (FROM sales_lines WHERE impossible)
