SELECT * EXCLUDE (received_at, sls_cust_id) FROM linked_lines WHERE received_at IS NULL
