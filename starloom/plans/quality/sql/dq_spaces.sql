WITH texts (check_name, row_key, cells) AS (
    SELECT 'dq_customer_spaces', cst_id::VARCHAR,
        MAP {'cst_firstname': cst_firstname, 'cst_lastname': cst_lastname, 'cst_key': cst_key}
    FROM silver_customers
    UNION ALL
    SELECT 'dq_product_spaces', prd_id::VARCHAR, MAP {'prd_nm': prd_nm, 'prd_key': prd_key}
    FROM silver_products
    UNION ALL
    SELECT 'dq_sales_spaces', sls_ord_num, MAP {'sls_ord_num': sls_ord_num} FROM silver_sales
    UNION ALL
    SELECT 'dq_demographic_spaces', cid, MAP {'cid': cid} FROM silver_demographics
    UNION ALL
    SELECT 'dq_location_spaces', cid, MAP {'cntry': cntry} FROM silver_locations
    UNION ALL
    SELECT unnest(['dq_category_spaces', 'dq_category_blank']), id,
        MAP {'cat': cat, 'subcat': subcat, 'maintenance': maintenance}
    FROM silver_categories
)
SELECT check_name, row_key, array_to_string([
    cell.key FOR cell IN map_entries(cells)
    IF regexp_matches(cell.value, if(check_name = 'dq_category_blank', '\A *\z', '\A | \z'))
], ',') AS bad_columns
FROM texts
WHERE bad_columns <> ''
