-- Each cleaned customer with every ERP row under its number, and the gender that prevails.
SELECT silver_customers.*, bdate, gen, cntry,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM silver_customers
LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
LEFT JOIN silver_locations ON silver_locations.cid = cst_key
