WITH judged AS (
    SELECT psf > avg(psf) OVER (PARTITION BY borough, building_class_category) AS is_dear,
           count(*) OVER (PARTITION BY borough, sale_date, sale_price) > 1 AS is_shared
    FROM checked_sales
    QUALIFY flagged
)
SELECT if(is_dear, 'too expensive', 'too cheap') AS side, count(*) AS flagged,
       count(*) FILTER (is_shared) AS same_price_on_other_lots
FROM judged
GROUP BY ALL
