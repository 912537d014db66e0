WITH tested (check_name, prd_id, prd_key, lookup_key, known) AS (
    SELECT 'never_sold', prd_id, prd_key, prd_key[7:] AS number,
        number IN (SELECT sls_prd_key FROM crm_sales_details)
    FROM crm_prd_info
    UNION ALL
    SELECT 'unknown_category', prd_id, prd_key, translate(prd_key[:5], '-', '_') AS category,
        category IN (SELECT id FROM erp_px_cat_g1v2)
    FROM crm_prd_info
)
SELECT * EXCLUDE (known), known IS NOT NULL AS certain FROM tested WHERE known IS NOT TRUE
