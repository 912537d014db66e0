SELECT order_number, product_key, customer_key, order_date, ship_date, due_date,
    sales_amount, quantity, price, product_number, category, customer_id, country, gender
FROM gold_incremental_refresh
