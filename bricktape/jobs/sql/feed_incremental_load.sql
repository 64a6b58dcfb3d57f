SELECT * EXCLUDE (record_id, arrival_day, load_no)
FROM fetched_feed_sales
QUALIFY row_number() OVER (
    PARTITION BY borough, neighborhood, sale_date, sale_price, gross_sqft
    ORDER BY load_no, record_id) = 1
