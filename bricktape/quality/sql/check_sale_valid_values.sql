SELECT sale_id AS row_id,
       (borough_code NOT BETWEEN 1 AND 5) IS TRUE AS bad_borough,
       (sale_price < 10000) IS TRUE AS bad_price,
       (gross_sqft <= 0) IS TRUE AS bad_footage
FROM export_rows
WHERE bad_borough OR bad_price OR bad_footage
