WITH @layers_from_records,
objects (layer, object_name) AS (
    SELECT DISTINCT unnest(['bronze', 'silver']), table_name FROM declared_columns
    UNION ALL SELECT 'gold', unnest(['dim_customers', 'dim_products', 'fact_sales'])
),
computed (layer, object_name, cells) AS (
    SELECT 'bronze', * FROM (@raw_rows)
    UNION ALL SELECT 'silver', * FROM (@silver_rows)
    UNION ALL SELECT 'gold', 'dim_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_products
    UNION ALL SELECT 'gold', 'fact_sales', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_sales
),
published AS (
    FROM computed WHERE layer = 'bronze' OR NOT EXISTS (FROM sales_lines WHERE impossible)
)
SELECT layer, object_name, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM objects LEFT JOIN published USING (layer, object_name)
GROUP BY ALL
