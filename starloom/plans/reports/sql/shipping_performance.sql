SELECT country, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count,
    count(*) FILTER (ship_date > due_date) AS late_count,
    avg(days) AS mean_days,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days))[(95 * count(*) + 99) // 100] AS p95_days
FROM (SELECT *, (ship_date - order_date)::INTEGER AS days FROM sales_star)
WHERE days >= 0 AND due_date IS NOT NULL
GROUP BY ALL
