SELECT *,
    lead(prd_start_dt - 1) OVER (
        PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line, prd_end_dt
    ) AS recomputed_end_dt,
    (prd_cost >= 0) IS NOT TRUE AS bad_cost,
    (prd_start_dt <= prd_end_dt) IS NOT TRUE AS bad_dates
FROM crm_prd_info
