-- Extracted and delivered customer rows that have an id, cleaned, with their rank by raw values.
SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    ),
    rank() OVER (
        ORDER BY r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr
    ) AS raw_rank
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta) AS r
WHERE cst_id IS NOT NULL
