WITH people (check_name, cst_id, customer_number, checked_date) AS (
    SELECT 'dq_customer_dates', cst_id, cst_key, cst_create_date FROM silver_customers
    UNION ALL SELECT 'dq_demographic_dates', NULL, cid, bdate FROM silver_demographics
)
SELECT *,
    CASE
        WHEN checked_date IS NULL THEN 'missing'
        WHEN year(checked_date) < 1900 THEN 'too_early'
        WHEN checked_date > DATE '2025-01-01' THEN 'future'
    END AS fault
FROM people
WHERE fault IS NOT NULL
