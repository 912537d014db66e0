WITH erp AS (
    SELECT 'dq_demographic_ref' AS check_name, cid, bdate, gen FROM silver_demographics
    UNION ALL BY NAME
    SELECT 'dq_location_ref' AS check_name, cid, cntry FROM silver_locations
)
SELECT * FROM erp ANTI JOIN silver_customers ON cst_key = cid
