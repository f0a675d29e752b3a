-- Distinct raw category ids.
SELECT DISTINCT id FROM erp_px_cat_g1v2
