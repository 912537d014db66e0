WITH named (
    customer_id, customer_number, first_name, last_name, country,
    marital_status, gender, birthdate, creation_date
) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry,
        cst_marital_status, gender, bdate, cst_create_date
    FROM customer_combinations
)
SELECT row_number() OVER (ORDER BY customer_id, country, gender, birthdate) AS customer_key, *
FROM named
