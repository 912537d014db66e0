WITH found AS (
    SELECT check_name FROM dq_keys
    UNION ALL SELECT check_name FROM dq_spaces
    UNION ALL SELECT check_name FROM dq_domains
    UNION ALL SELECT check_name FROM dq_person_dates
    UNION ALL SELECT check_name FROM dq_category_refs
    UNION ALL SELECT check_name FROM dq_sales_orphans
    UNION ALL SELECT check_name FROM dq_erp_orphans
    UNION ALL SELECT 'dq_sales_key' FROM dq_sales_key
    UNION ALL SELECT 'dq_product_dates' FROM dq_product_dates
    UNION ALL SELECT 'dq_product_overlap' FROM dq_product_overlap
    UNION ALL SELECT 'dq_sales_dates' FROM dq_sales_dates
    UNION ALL SELECT 'dq_sales_measures' FROM dq_sales_measures
),
checks (name, counts) AS (
    SELECT name, name FROM unnest([
        'dq_customer_key', 'dq_customer_spaces', 'dq_customer_gender', 'dq_customer_marital',
        'dq_customer_dates', 'dq_product_key', 'dq_product_spaces', 'dq_product_line',
        'dq_product_dates', 'dq_product_overlap', 'dq_product_category', 'dq_sales_key',
        'dq_sales_spaces', 'dq_sales_dates', 'dq_sales_measures', 'dq_sales_product_ref',
        'dq_sales_customer_ref', 'dq_demographic_key', 'dq_demographic_spaces',
        'dq_demographic_gender', 'dq_demographic_dates', 'dq_demographic_ref', 'dq_location_key',
        'dq_location_spaces', 'dq_location_country', 'dq_location_ref', 'dq_category_key',
        'dq_category_spaces', 'dq_category_blank', 'dq_category_ref'
    ]) AS listed (name)
    UNION ALL VALUES
        ('dq_unmatched_demographics', 'dq_demographic_ref'),
        ('dq_unmatched_locations', 'dq_location_ref'),
        ('dq_missing_product_count', 'dq_sales_product_ref'),
        ('dq_missing_customer_count', 'dq_sales_customer_ref')
)
SELECT name AS check_name, count(found.check_name) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN found ON found.check_name = counts
GROUP BY name
