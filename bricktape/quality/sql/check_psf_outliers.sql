SELECT sale_id, borough, building_class_category, psf,
       pow(10, low_fence) AS low_psf, pow(10, high_fence) AS high_psf, peers
FROM checked_sales
WHERE flagged
