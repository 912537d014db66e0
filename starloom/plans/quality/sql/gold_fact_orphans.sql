SELECT * FROM sales_star WHERE customer_id IS NULL
