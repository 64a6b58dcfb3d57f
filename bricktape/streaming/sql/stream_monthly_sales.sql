SELECT strftime(sale_date, '%Y-%m') AS month, borough, count(*) AS sales,
       avg(sale_price / gross_sqft) AS avg_psf
FROM (SELECT DISTINCT borough, neighborhood, sale_date, sale_price, gross_sqft FROM feed_sales)
GROUP BY ALL
