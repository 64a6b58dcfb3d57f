SELECT DISTINCT record_id, borough, building_class_category, sale_date,
       sale_price / gross_sqft AS psf, if(log10(psf) < low_fence, 'below', 'above') AS side
FROM feed_sales JOIN fences USING (borough, building_class_category)
WHERE log10(psf) NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9
