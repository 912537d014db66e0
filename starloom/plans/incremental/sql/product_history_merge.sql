WITH winners AS (
    SELECT DISTINCT ON (prd_id) * FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    ORDER BY received_at DESC, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
),
merged AS (FROM crm_prd_info ANTI JOIN winners USING (prd_id) UNION ALL BY NAME FROM winners)
SELECT cleaned.* EXCLUDE (dwh_created_at), received_at
FROM (WITH crm_prd_info AS (FROM merged) FROM (@silver_products)) AS cleaned
LEFT JOIN winners USING (prd_id)
