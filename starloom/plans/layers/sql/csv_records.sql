-- Every data record of a known table, with its field values and its first fault.
WITH layouts AS (
    SELECT table_name AS target_table, list(data_type ORDER BY place) AS types
    FROM declared_columns
    GROUP BY ALL
),
split AS (
    SELECT *, [
        CASE
            WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
            WHEN field <> '' THEN field
        END
        FOR field IN regexp_extract_all(
            regexp_replace(line_text, '\r\z', '') || ',', '((?:[^,"]|"[^"]*")*),', 1
        )
    ] AS fields
    FROM extract_lines JOIN layouts USING (target_table)
    WHERE line_no <> 1
),
tested AS (
    SELECT *, [
        CASE
            WHEN fields[i] IS NULL THEN NULL
            WHEN types[i] = 'VARCHAR' THEN if(length(fields[i]) > 50, 'too_long', NULL)
            WHEN types[i] = 'DATE' THEN if(
                regexp_full_match(fields[i], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND TRY_CAST(fields[i] AS DATE) >= DATE '0001-01-01', NULL, 'bad_date'
            )
            WHEN NOT regexp_full_match(fields[i], ' *[-+]?[0-9]+ *') THEN 'bad_integer'
            WHEN TRY_CAST(fields[i] AS BIGINT) IS NULL THEN 'bad_integer'
            WHEN types[i] = 'INTEGER' AND TRY_CAST(fields[i] AS INTEGER) IS NULL THEN 'bad_integer'
        END
        FOR i IN generate_series(1, len(types))
    ] AS faults
    FROM split
)
SELECT file_name, line_no, target_table, line_text, fields,
    CASE
        WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(fields) <> len(types) THEN 'field_count'
        WHEN list_contains(faults, 'bad_integer') THEN 'bad_integer'
        WHEN list_contains(faults, 'bad_date') THEN 'bad_date'
        WHEN list_contains(faults, 'too_long') THEN 'too_long'
    END AS reason
FROM tested
