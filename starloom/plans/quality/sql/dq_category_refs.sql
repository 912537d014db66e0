WITH lacking AS (
    SELECT DISTINCT cat_id FROM silver_products ANTI JOIN silver_categories ON id = cat_id
)
SELECT 'dq_category_ref' AS check_name, cat_id FROM lacking
UNION ALL
SELECT 'dq_product_category', cat_id FROM lacking
WHERE cat_id IS NULL OR NOT EXISTS (FROM silver_categories WHERE id IS NULL)
