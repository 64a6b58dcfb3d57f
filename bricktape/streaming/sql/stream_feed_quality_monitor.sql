SELECT arrival_day, count(*) AS received,
       count(*) FILTER (sale_price IS NULL) AS price_missing,
       count(*) FILTER (sale_price = 0) AS price_zero,
       count(*) FILTER (sale_price > 0 AND sale_price < 10000) AS price_nominal,
       count(*) FILTER (coalesce(gross_sqft, 0) = 0) AS footage_missing_or_zero,
       count(*) FILTER (record_id IN (SELECT record_id FROM feed_sales)) AS kept
FROM feed_records
GROUP BY arrival_day
