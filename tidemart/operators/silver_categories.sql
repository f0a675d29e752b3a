-- The category table unchanged.
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
