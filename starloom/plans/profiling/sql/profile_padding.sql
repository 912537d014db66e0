WITH cells (check_name, raw_value, tested) AS (
    SELECT 'profile_first_name', cst_firstname, [cst_firstname] FROM crm_cust_info
    UNION ALL
    SELECT 'profile_last_name', cst_lastname, [cst_lastname] FROM crm_cust_info
    UNION ALL
    SELECT 'profile_order_number', sls_ord_num, [ifnull(sls_ord_num, ' ')] FROM crm_sales_details
    UNION ALL
    SELECT 'profile_category_spaces', cat, [cat, subcat, maintenance] FROM erp_px_cat_g1v2
)
SELECT check_name, raw_value, count(*) AS row_count
FROM cells
WHERE list_bool_or([regexp_matches(cell, '\A | \z') FOR cell IN tested])
GROUP BY ALL
