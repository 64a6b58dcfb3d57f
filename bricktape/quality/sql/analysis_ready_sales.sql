SELECT * EXCLUDE (month, psf)
FROM sales
WHERE sale_id NOT IN (SELECT sale_id FROM checked_sales WHERE flagged)
