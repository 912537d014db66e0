WITH old AS (
    SELECT DISTINCT ON (product_number) * FROM dim_products ORDER BY product_key DESC
),
new AS (
    SELECT DISTINCT ON (product_number) *
    FROM (WITH silver_products AS (FROM product_history_merge) FROM (@dim_products))
    ORDER BY product_key DESC
)
SELECT product_number, old.product_key AS old_product_key, new.product_key AS new_product_key,
    old.cost AS old_cost, new.cost AS new_cost,
    CASE
        WHEN old.product_key IS NULL THEN 'added'
        WHEN new.product_key IS NULL THEN 'removed'
        WHEN struct_update(old, product_key := 0)
            IS DISTINCT FROM struct_update(new, product_key := 0) THEN 'changed'
        WHEN old.product_key <> new.product_key THEN 'rekeyed'
        ELSE 'same'
    END AS outcome
FROM old FULL JOIN new USING (product_number)
WHERE product_number IS NOT NULL
