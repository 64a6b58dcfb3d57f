SELECT month, count(*) AS sales, avg(psf) AS avg_psf FROM sales GROUP BY ALL
