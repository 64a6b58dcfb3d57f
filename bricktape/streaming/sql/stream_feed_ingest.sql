SELECT * EXCLUDE (record_id, arrival_day), record_id
FROM feed_sales
QUALIFY row_number() OVER (
    PARTITION BY borough, neighborhood, sale_date, sale_price, gross_sqft ORDER BY record_id) = 1
