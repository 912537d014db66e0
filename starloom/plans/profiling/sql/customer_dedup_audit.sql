SELECT *,
    if(cst_id IS NULL, NULL, row_number() OVER versions) AS row_num,
    CASE WHEN row_num = 1 THEN 'kept' WHEN row_num > 1 THEN 'superseded' ELSE 'keyless' END AS fate
FROM crm_cust_info
WINDOW versions AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST,
        cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)
