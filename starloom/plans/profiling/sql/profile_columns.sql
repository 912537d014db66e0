WITH counted AS (
    SELECT table_name, column_name, cell, count(*) FILTER (present) AS n,
        if(data_type IN ('INTEGER', 'BIGINT'), TRY_CAST(cell AS BIGINT), NULL) AS number
    FROM raw_cells
    GROUP BY ALL
)
SELECT table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(trim(cell, ' ') = '', n, 0))::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    first(cell ORDER BY number, cell) AS min_value,
    first(cell ORDER BY number DESC, cell DESC) AS max_value,
    first(cell ORDER BY cell IS NULL, n DESC, number, cell) AS top_value,
    max(if(cell IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY ALL
