WITH days AS (
    SELECT bdate, count(*) AS row_count FROM erp_cust_az12 WHERE bdate IS NOT NULL GROUP BY ALL
)
SELECT 'earliest' AS kind, * FROM days QUALIFY bdate = min(bdate) OVER ()
UNION ALL SELECT 'latest', * FROM days QUALIFY bdate = max(bdate) OVER ()
UNION ALL SELECT 'future', * FROM days WHERE bdate > DATE '2025-01-01'
