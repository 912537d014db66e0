SELECT
    prd_id,
    translate(p.prd_key[:5], '-', '_') AS cat_id,
    p.prd_key[7:] AS prd_key,
    prd_nm,
    ifnull(p.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'m': 'Mountain', 'r': 'Road', 't': 'Touring', 's': 'Other Sales'}
            [lower(trim(p.prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    prd_start_dt,
    lead(prd_start_dt - 1) OVER history AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_created_at
FROM crm_prd_info AS p
WINDOW history AS (
    PARTITION BY p.prd_key
    ORDER BY prd_start_dt, prd_id, prd_nm, p.prd_cost, p.prd_line, p.prd_end_dt
)
