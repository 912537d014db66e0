SELECT cst_gndr, gen, gender AS new_gender, count(*) AS row_count,
    row_number() OVER (ORDER BY cst_gndr, gen) AS sort_position
FROM customer_combinations
GROUP BY cst_gndr, gen, gender
