-- DuckDB's edit distance counts bytes, so one edit of a code point is spelled out with slices.
WITH people AS (
    SELECT DISTINCT customer_id, birthdate,
        translate(
            first_name || ' ' || last_name,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM dim_customers
    WHERE first_name <> '' AND last_name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    min(a.birthdate) AS birthdate, (a.name <> b.name)::INTEGER AS edits
FROM people AS a JOIN people AS b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    )
    FOR i IN generate_series(0, length(a.name))
])
GROUP BY ALL
