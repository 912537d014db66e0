-- All silver checks, applied to whatever stands in for the silver tables where this is pasted.
WITH dq_keys AS (@dq_keys),
dq_spaces AS (@dq_spaces),
dq_domains AS (@dq_domains),
dq_person_dates AS (@dq_person_dates),
dq_category_refs AS (@dq_category_refs),
dq_sales_orphans AS (@dq_sales_orphans),
dq_erp_orphans AS (@dq_erp_orphans),
dq_sales_key AS (@dq_sales_key),
dq_product_dates AS (@dq_product_dates),
dq_product_overlap AS (@dq_product_overlap),
dq_sales_dates AS (@dq_sales_dates),
dq_sales_measures AS (@dq_sales_measures)
FROM (@silver_quality_report)
