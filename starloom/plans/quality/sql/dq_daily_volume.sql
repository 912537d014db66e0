WITH calendar AS (
    SELECT day::DATE AS order_date, count(sls_order_dt) AS line_count
    FROM generate_series(DATE '1900-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days (day)
    LEFT JOIN silver_sales ON sls_order_dt = day::DATE
    GROUP BY ALL
),
compared AS (
    SELECT *,
        CASE WHEN count(nullif(line_count, 0)) OVER four_weeks >= 3
            THEN avg(nullif(line_count, 0)) OVER four_weeks
        END AS usual_lines
    FROM calendar
    WINDOW four_weeks AS (
        PARTITION BY dayofweek(order_date) ORDER BY order_date
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
    CASE
        WHEN usual_lines IS NULL THEN NULL
        WHEN abs(line_count - usual_lines) <= 4 * sqrt(usual_lines) THEN 'normal'
        WHEN line_count <= usual_lines / 2 THEN 'low'
        WHEN line_count >= usual_lines * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM compared
WHERE line_count > 0 OR usual_lines > 0
