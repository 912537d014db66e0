WITH spellings AS (
    SELECT column_name, cell AS raw_value, count(*) AS row_count
    FROM raw_cells
    WHERE present AND column_name IN (
        'cst_gndr', 'cst_marital_status', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance'
    )
    GROUP BY ALL
),
labels (labelled_column, pattern, label) AS (VALUES
    ('cst_gndr', '(?i)f', 'Female'), ('cst_gndr', '(?i)m', 'Male'),
    ('cst_marital_status', '(?i)s', 'Single'), ('cst_marital_status', '(?i)m', 'Married'),
    ('prd_line', '(?i)m', 'Mountain'), ('prd_line', '(?i)r', 'Road'),
    ('prd_line', '(?i)t', 'Touring'), ('prd_line', '(?i)s', 'Other Sales'),
    ('gen', '(?i)f|female', 'Female'), ('gen', '(?i)m|male', 'Male'),
    ('cntry', 'DE', 'Germany'), ('cntry', 'US|USA', 'United States'), ('cntry', '', 'n/a')
)
SELECT column_name, raw_value,
    ifnull(label, if(column_name IN ('cntry', 'cat', 'subcat', 'maintenance'), raw_value, 'n/a'))
        AS standard_value,
    row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY raw_value) AS sort_position
FROM spellings
LEFT JOIN labels
    ON labelled_column = column_name
    AND regexp_full_match(trim(ifnull(raw_value, ''), ' '), pattern)
