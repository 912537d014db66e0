-- The records of the files that have no bad record.
SELECT * FROM csv_records
QUALIFY count(reason) OVER (PARTITION BY target_table, file_name) = 0
