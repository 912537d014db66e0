WITH judged AS (
    SELECT *, present AND NOT bool_or((length(cell) > 50) IS TRUE) OVER (PARTITION BY table_name)
        AS loaded
    FROM raw_cells
)
SELECT table_name, column_name,
    count(*) FILTER (loaded) AS row_count,
    count(*) FILTER (loaded AND cell IS NULL) AS null_count,
    count(DISTINCT cell) FILTER (loaded) AS distinct_count,
    if(data_type = 'VARCHAR', ifnull(sum(length(cell)) FILTER (loaded), 0), NULL)::BIGINT
        AS text_length
FROM judged
GROUP BY table_name, column_name, data_type
