WITH exported AS (
    SELECT borough, neighborhood, sale_date, sale_price, gross_sqft FROM sales
), fed AS (
    SELECT borough, neighborhood, sale_date, sale_price, gross_sqft FROM feed_sales
), placed AS (
    SELECT *, 'both' AS place FROM (FROM exported INTERSECT FROM fed)
    UNION ALL SELECT *, 'export' FROM (FROM exported EXCEPT FROM fed)
    UNION ALL SELECT *, 'feed' FROM (FROM fed EXCEPT FROM exported)
)
SELECT strftime(sale_date, '%Y-%m') AS month, borough,
       count(*) FILTER (place = 'both') AS in_both,
       count(*) FILTER (place = 'export') AS export_only,
       count(*) FILTER (place = 'feed') AS feed_only
FROM placed
GROUP BY ALL
