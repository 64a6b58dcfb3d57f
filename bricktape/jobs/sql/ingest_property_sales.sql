SELECT * EXCLUDE (month, psf) FROM sales
