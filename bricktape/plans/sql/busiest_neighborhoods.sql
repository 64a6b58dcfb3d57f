SELECT borough, neighborhood, count(*) AS sales, avg(psf) AS avg_psf
FROM sales GROUP BY ALL HAVING count(*) >= 100
ORDER BY count(*) DESC, borough, neighborhood NULLS LAST
LIMIT 15
