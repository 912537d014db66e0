SELECT DISTINCT unnest(['bronze', 'silver']) AS layer, table_name AS object_name
FROM declared_columns
UNION ALL SELECT 'gold', unnest(['dim_customers', 'dim_products', 'fact_sales'])
