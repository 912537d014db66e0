WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date) cst_id, cst_create_date AS valid_from,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS details
    FROM customer_records
    WHERE cst_create_date IS NOT NULL
    ORDER BY raw_rank
),
changes AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY cst_id ORDER BY valid_from)
)
SELECT cst_id, row_number() OVER in_time AS version_no, details.*, valid_from,
    lead(valid_from - 1) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY valid_from)
