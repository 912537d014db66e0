SELECT target_table, file_name,
    count(*) FILTER (line_no <> 1) AS records,
    count(reason) AS bad_records,
    if(bad_records > 0, 'failed', 'loaded') AS status,
    if(bad_records > 0, 0, records) AS rows_loaded
FROM extract_lines LEFT JOIN csv_records USING (target_table, file_name, line_no)
WHERE target_table IN (SELECT table_name FROM declared_columns)
GROUP BY target_table, file_name
