WITH stored (layer, object_name, id, number, amount, customer_key) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id, cst_key, NULL, NULL FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', NULL, NULL, NULL, NULL FROM crm_prd_info
    UNION ALL
    SELECT 'bronze', 'crm_sales_details', sls_cust_id, NULL, sls_sales, NULL FROM crm_sales_details
    UNION ALL SELECT 'bronze', 'erp_cust_az12', NULL, cid, NULL, NULL FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', NULL, cid, NULL, NULL FROM erp_loc_a101
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', NULL, NULL, NULL, NULL FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id, cst_key, NULL, NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', NULL, NULL, NULL, NULL FROM silver_products
    UNION ALL
    SELECT 'silver', 'crm_sales_details', sls_cust_id, NULL, sls_sales, NULL FROM silver_sales
    UNION ALL SELECT 'silver', 'erp_cust_az12', NULL, cid, NULL, NULL FROM silver_demographics
    UNION ALL SELECT 'silver', 'erp_loc_a101', NULL, cid, NULL, NULL FROM silver_locations
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', NULL, NULL, NULL, NULL FROM silver_categories
    UNION ALL
    SELECT 'gold', 'dim_customers', customer_id, NULL, NULL, customer_key FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products', NULL, NULL, NULL, NULL FROM dim_products
    UNION ALL
    SELECT 'gold', 'fact_sales', customer_id, NULL, sales_amount, customer_key FROM sales_star
),
marked AS (
    SELECT *, (id IN (SELECT cst_id FROM erasure_requests)) IS TRUE AS requested,
        regexp_replace(upper(regexp_replace(number, '[^A-Za-z0-9]', '', 'g')), '^(NAS)+', '')
            AS loose
    FROM stored
),
erased_numbers AS (
    SELECT loose FROM marked WHERE layer = 'bronze' AND requested AND loose <> ''
    EXCEPT SELECT loose FROM marked WHERE layer = 'silver' AND id IS NOT NULL AND NOT requested
),
judged AS (
    SELECT *, requested OR (id IS NULL AND loose IN (FROM erased_numbers)) IS TRUE AS erased
    FROM marked
),
objects AS (
    SELECT *, object_name IN ('crm_sales_details', 'fact_sales') AS is_sales FROM standard_objects
)
SELECT layer, object_name, count(erased) AS rows_before,
    count(erased) FILTER (is_sales OR NOT erased) AS rows_after,
    if(is_sales, count(erased) FILTER (erased OR id IS NULL), NULL) AS anonymous_rows,
    if(is_sales, ifnull(sum(amount), 0), NULL)::BIGINT AS amount_total,
    CASE WHEN object_name IN ('dim_customers', 'fact_sales')
        THEN ifnull(sum(customer_key) FILTER (NOT erased), 0)::BIGINT
    END AS key_total
FROM objects LEFT JOIN judged USING (layer, object_name)
GROUP BY layer, object_name, is_sales
