WITH aligned AS (
    SELECT 'profile_demographic_ref' AS check_name,
        * REPLACE (regexp_replace(cid, '^NAS', '') AS cid)
    FROM erp_cust_az12
    UNION ALL BY NAME
    SELECT 'profile_location_ref' AS check_name, * REPLACE (translate(cid, '-', '') AS cid)
    FROM erp_loc_a101
)
SELECT * FROM aligned WHERE cid <> ALL (SELECT cst_key FROM silver_customers)
