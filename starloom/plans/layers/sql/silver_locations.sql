SELECT
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'n/a'}
            [trim(cntry, ' ')],
        cntry,
        'n/a'
    ) AS cntry,
    TIMESTAMP '2025-01-01' AS dwh_created_at
FROM erp_loc_a101
