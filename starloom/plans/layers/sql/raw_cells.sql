-- Every cell of the six raw tables. A column of an empty table has one row that is not present.
SELECT table_name, column_name, data_type, cells IS NOT NULL AS present, cells[place] AS cell
FROM declared_columns LEFT JOIN raw_rows USING (table_name)
