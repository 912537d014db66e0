SELECT * FROM crm_sales_details WHERE regexp_matches(sls_ord_num, '\A | \z') IS NOT FALSE
