SELECT sale_id, borough, block, lot, sale_date FROM sales WHERE block IS NULL OR lot IS NULL
