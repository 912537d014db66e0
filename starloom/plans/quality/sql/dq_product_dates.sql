WITH judged AS (
    SELECT * EXCLUDE (dwh_created_at),
        (prd_start_dt BETWEEN DATE '1900-01-01' AND DATE '2025-01-01') IS TRUE AS starts_well
    FROM silver_products
)
SELECT * EXCLUDE (starts_well), starts_well AND prd_end_dt IS NULL AS only_open_end
FROM judged
WHERE (starts_well AND prd_start_dt <= prd_end_dt) IS NOT TRUE
