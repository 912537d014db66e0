-- The verdict on a candidate, given the reports `earlier` and `later` of the checks.
SELECT check_name, earlier.violations AS violations_before, later.violations AS violations_after,
    check_name IN ('dq_sales_customer_ref', 'dq_sales_product_ref', 'dq_category_ref')
        AND violations_after > violations_before AS blocks,
    if(bool_or(blocks) OVER (), 'held', 'published') AS status,
    if(status = 'held', violations_before, violations_after) AS violations
FROM earlier JOIN later USING (check_name)
