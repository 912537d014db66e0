-- Every row of the six raw tables, as a list of texts.
SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2
