SELECT min(sale_id) AS first_sale_id, borough, block, sale_date, sale_price,
       count(*) AS lots, sum(gross_sqft) AS total_sqft,
       sale_price / total_sqft AS deal_psf, avg(psf) AS avg_lot_psf
FROM sales
WHERE block IS NOT NULL AND lot IS NOT NULL
GROUP BY borough, block, sale_date, sale_price
HAVING lots > 1
