WITH open_days AS (
    SELECT category, order_number, order_date, due_date, sales_amount,
        order_date + unnest(range(least(ship_date, DATE '2025-01-02') - order_date))::INTEGER
            AS snapshot_date
    FROM sales_star
    WHERE order_date >= DATE '1900-01-01' AND ship_date IS NOT NULL
)
SELECT category, snapshot_date, count(*) AS open_lines, count(DISTINCT order_number) AS open_orders,
    ifnull(sum(sales_amount), 0)::BIGINT AS open_amount,
    count(*) FILTER (due_date < snapshot_date) AS overdue_lines,
    (snapshot_date - min(order_date))::INTEGER AS oldest_days
FROM open_days
GROUP BY category, snapshot_date
