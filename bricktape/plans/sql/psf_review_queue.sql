SELECT sale_id, psf AS price_per_sqft, borough, neighborhood, building_class_category,
       sale_price, gross_sqft, sale_date, block, lot
FROM checked_sales WHERE flagged
ORDER BY psf DESC, sale_id
LIMIT 25
