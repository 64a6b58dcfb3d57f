SELECT * EXCLUDE (record_id, arrival_day, load_no), load_no = 4 AS recovered
FROM (
    SELECT * FROM fetched_feed_sales
    UNION ALL
    SELECT *, 4 FROM feed_sales WHERE sale_date >= DATE '2017-09-01'
)
QUALIFY row_number() OVER (
    PARTITION BY borough, neighborhood, sale_date, sale_price, gross_sqft
    ORDER BY load_no, record_id) = 1
