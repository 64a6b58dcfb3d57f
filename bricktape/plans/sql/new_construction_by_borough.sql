SELECT borough, count(*) AS total_sales,
       count(*) FILTER (year_built >= 2000) AS built_since_2000,
       100 * built_since_2000 / total_sales AS pct_new,
       avg(psf) FILTER (year_built >= 2000) AS new_psf,
       avg(psf) FILTER (year_built < 1950) AS prewar_psf
FROM sales WHERE year_built > 1800 GROUP BY borough
