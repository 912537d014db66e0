WITH loose AS (
    SELECT written,
        regexp_replace(upper(regexp_replace(written, '[^A-Za-z0-9]', '', 'g')), '^(NAS)+', '')
            AS loose_key
    FROM (SELECT cid AS written FROM dq_erp_orphans UNION SELECT cst_key FROM silver_customers)
),
strays AS (
    SELECT check_name, cid, count(*) AS row_count, loose_key
    FROM dq_erp_orphans JOIN loose ON written = cid
    GROUP BY ALL
),
owners AS (
    SELECT loose_key, cst_id AS owner
    FROM silver_customers JOIN loose ON written = cst_key
    WHERE loose_key <> ''
)
SELECT strays.*, count(owner) AS candidates, if(count(owner) = 1, min(owner), NULL) AS cst_id
FROM strays LEFT JOIN owners USING (loose_key)
GROUP BY ALL
