SELECT sale_id, lag(sale_id) OVER parcel AS previous_sale_id, borough, block, lot, sale_date,
       (sale_date - lag(sale_date) OVER parcel)::INTEGER AS days_between,
       100 * (sale_price / lag(sale_price) OVER parcel - 1) AS price_change_pct,
       gross_sqft = lag(gross_sqft) OVER parcel AS same_footage
FROM sales
WHERE block IS NOT NULL AND lot IS NOT NULL
WINDOW parcel AS (PARTITION BY borough, block, lot ORDER BY sale_date, sale_id)
QUALIFY previous_sale_id IS NOT NULL
