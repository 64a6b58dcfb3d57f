SELECT borough, block, lot, sale_date, sale_price, count(*) AS copies
FROM sale_records GROUP BY ALL HAVING copies > 1
