SELECT * EXCLUDE (fields) FROM csv_records WHERE reason IS NOT NULL
