SELECT sale_id, year_built, year(sale_date)::INTEGER AS sale_year
FROM sales
WHERE coalesce(year_built, 0) NOT BETWEEN 1800 AND sale_year
