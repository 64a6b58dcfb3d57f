SELECT * EXCLUDE (record_id, arrival_day) FROM feed_sales
