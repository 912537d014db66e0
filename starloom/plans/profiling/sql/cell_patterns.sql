-- The number of cells of every raw column that have each pattern.
-- Characters beyond the basic multilingual plane are never masked.
SELECT table_name, column_name,
    cell.regexp_replace('[^\P{Nd}\x{10000}-\x{10FFFF}]', '9', 'g')
        .regexp_replace('[^\P{Lu}\x{10000}-\x{10FFFF}]', 'A', 'g')
        .regexp_replace('[^\P{Ll}\x{10000}-\x{10FFFF}]', 'a', 'g') AS pattern,
    count(*) AS row_count
FROM raw_cells
WHERE present
GROUP BY ALL
