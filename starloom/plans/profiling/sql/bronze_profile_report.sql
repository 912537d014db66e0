SELECT 'customer_dedup_audit' AS profile_name, count(*) AS result_rows FROM customer_dedup_audit
UNION ALL SELECT 'profile_keys', count(*) FROM profile_keys
UNION ALL SELECT 'profile_padding', count(*) FROM profile_padding
UNION ALL SELECT 'profile_code_values', count(*) FROM profile_code_values
UNION ALL SELECT 'profile_products', count(*) FROM profile_products
UNION ALL SELECT 'profile_product_refs', count(*) FROM profile_product_refs
UNION ALL SELECT 'profile_unmatched_keys', count(*) FROM profile_unmatched_keys
UNION ALL SELECT 'profile_order_dates', count(*) FROM profile_order_dates
UNION ALL SELECT 'profile_measures', count(*) FROM profile_measures
UNION ALL SELECT 'profile_measure_repair', count(*) FROM profile_measure_repair
UNION ALL SELECT 'profile_birthdates', count(*) FROM profile_birthdates
