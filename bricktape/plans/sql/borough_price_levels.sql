SELECT borough, count(*) AS sales, avg(psf) AS avg_psf, avg(sale_price) AS avg_price,
       2017 - avg(year_built) AS avg_building_age
FROM sales WHERE year_built > 1800 GROUP BY ALL
