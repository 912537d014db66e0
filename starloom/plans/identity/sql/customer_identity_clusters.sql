WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(trim(cst_key, ' '), '') AS number FROM customer_records
),
reachable (origin, cst_id) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT origin, other.cst_id
    FROM reachable JOIN numbers USING (cst_id) JOIN numbers AS other USING (number)
)
SELECT origin AS cst_id, min(reachable.cst_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY origin
