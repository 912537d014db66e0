SELECT
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}[lower(trim(gen, ' '))],
        'n/a'
    ) AS gen,
    TIMESTAMP '2025-01-01' AS dwh_created_at
FROM erp_cust_az12
