SELECT target_table, ifnull(reason, 'loaded') AS outcome,
    count(*) AS records, count(DISTINCT file_name) AS file_count
FROM csv_records
GROUP BY ALL
