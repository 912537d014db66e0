WITH records AS (SELECT target_table, fields, file_name AS file, line_no FROM sound_records),
lines AS (
    WITH crm_sales_details AS (FROM bronze_load_sales),
    crm_sales_delta AS (SELECT NULL::TIMESTAMP AS received_at WHERE false)
    SELECT *, raw.file_name AS file, raw.line_no FROM (@sales_lines)
),
products AS (
    SELECT fields[2][7:] AS number, translate(fields[2][:5], '-', '_') AS cat_id, file, line_no
    FROM records
    WHERE target_table = 'crm_prd_info'
    QUALIFY lead(TRY_CAST(fields[6] AS DATE)) OVER (
        PARTITION BY fields[2]
        ORDER BY TRY_CAST(fields[6] AS DATE), TRY_CAST(fields[1] AS BIGINT), fields[3],
            TRY_CAST(fields[4] AS INTEGER), fields[5], TRY_CAST(fields[7] AS DATE), file, line_no
    ) IS NULL
),
customers AS (
    SELECT DISTINCT ON (cst_id) cst_id, cst_key, file_name AS file, line_no
    FROM bronze_load_customers
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname,
        cst_marital_status, cst_gndr, file, line_no
),
categories AS (FROM records WHERE target_table = 'erp_px_cat_g1v2'),
people AS (FROM records WHERE target_table = 'erp_cust_az12'),
places AS (
    SELECT *,
        coalesce(
            MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'n/a'}
                [trim(fields[2], ' ')],
            fields[2],
            'n/a'
        ) AS country
    FROM records
    WHERE target_table = 'erp_loc_a101'
)
SELECT sls_ord_num AS order_number, sls_sales AS sales_amount, number AS product_number,
    cst_id AS customer_id, country,
    lines.file AS sales_file, lines.line_no AS sales_line_no,
    products.file AS product_file, products.line_no AS product_line_no,
    categories.file AS category_file, categories.line_no AS category_line_no,
    customers.file AS customer_file, customers.line_no AS customer_line_no,
    people.file AS demographic_file, people.line_no AS demographic_line_no,
    places.file AS location_file, places.line_no AS location_line_no
FROM lines
LEFT JOIN products ON number = sls_prd_key
LEFT JOIN categories ON categories.fields[1] = cat_id
LEFT JOIN customers ON cst_id = sls_cust_id
LEFT JOIN people ON regexp_replace(people.fields[1], '^NAS', '') = cst_key
LEFT JOIN places ON translate(places.fields[1], '-', '') = cst_key
WHERE NOT EXISTS (FROM lines WHERE impossible)
