SELECT * EXCLUDE (sls_cust_id) FROM linked_lines WHERE received_at IS NOT NULL
